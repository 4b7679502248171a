"""Lenient CSV parsing. The malformed lines are synthetic test data."""

import csv
import itertools

import pytest
from pyspark.sql.functions import col, count

from orderlens.functions.csv_fields import field_count, parse_strict, split_fields
from orderlens.plans.literals import create_literal_df
from orderlens.sources.csv_lines import CsvFolder, read_csv, make_unique_column_names
from tests.comparison import assert_same_rows
from tests.samples import make_csv_source_lines, make_df

DIRTY_FILE = [
    "id,a,d",
    "1,x,2020-01-01",
    "2,x,y,2020-01-02",
    "3,short",
    '4,"q,r",NULL',
    "5,NA,",
    "",
    '6,"a""b",2020-01-03 00:00:00.000',
    "7,x,2020-01-01,",
]


def make_csv_folder(spark, lines, **options):
    return CsvFolder.open(
        make_df(spark, "source_lines", make_csv_source_lines("in", "a.csv", lines)),
        "in",
        **options,
    )


def test_split_fields_matches_stdlib_csv_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    lines_df = create_literal_df(spark, [(line,) for line in lines], "line string")
    split_df = lines_df.select(
        "line", split_fields(col("line")), field_count(col("line"))
    )
    expected = ((line, next(csv.reader([line]))) for line in lines)
    assert_same_rows(
        split_df, [(line, fields, len(fields)) for line, fields in expected]
    )


def test_long_quoted_field_is_not_truncated(spark):
    df = make_csv_folder(spark, ["a,b", '"' + 'x"",' * 200_000 + '",end']).text_rows()
    assert_same_rows(df, [('x",' * 200_000, "end")])


def test_rejects_lines_with_extra_fields_and_pads_missing_fields(spark):
    folder = make_csv_folder(spark, DIRTY_FILE)
    assert_same_rows(
        folder.typed_rows(),
        [
            (1, "x", "2020-01-01"),
            (3, "short", None),
            (4, "q,r", None),
            (5, None, None),
            (6, 'a"b', "2020-01-03 00:00:00.000"),
        ],
    )
    assert_same_rows(
        folder.rejected_lines().select("line_no", "found_fields"), [(3, 4), (9, 4)]
    )
    assert folder.text_rows().select("id").count() == 5


def test_missing_tokens_can_be_overridden(spark):
    df = make_csv_folder(
        spark, ["country", "NA", "?"], missing_tokens=["?"]
    ).text_rows()
    assert_same_rows(df, [("NA",), (None,)])


def test_single_nonconforming_value_widens_inferred_type(spark):
    lines = [
        "whole,huge,real,padded,none",
        "+1,1,1,1,",
        "-2,9223372036854775808,1e-3, 2,NaN",
    ]
    types = [
        data_type for _, data_type in make_csv_folder(spark, lines).typed_rows().dtypes
    ]
    assert types == ["bigint", "double", "double", "string", "double"]


def test_expected_types_preserve_leading_zeros_and_id_precision(spark):
    folder = make_csv_folder(spark, ["code,id", "007,9007199254740993", "7,1.5"])
    df = folder.typed_rows({"code": "string", "id": "bigint"})
    assert_same_rows(df, [("007", "9007199254740993"), ("7", "1.5")])


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "date",
            ["2024-02-29", "2024-01-01 23:59:59.5"],
            ["2023-02-29", "2024", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            ["2024-01-01"],
            ["2024-01-01 24:00:00", "2024-01-01 10:00", "today"],
        ),
        ("bigint", ["-0", "+12"], ["1.0", "12 ", "12\n", "１２"]),
        ("decimal(14,4)", [".5", "1e2", "3."], ["1e20", "Infinity", "1d", "1,5"]),
    ],
)
def test_parse_strict_accepts_only_valid_values(spark, data_type, readable, unreadable):
    text_df = create_literal_df(
        spark, [(text,) for text in readable + unreadable], "text string"
    )
    valid_df = text_df.filter(parse_strict(col("text"), data_type).isNotNull())
    assert [row.text for row in valid_df.collect()] == readable


def test_blank_and_duplicate_headers_get_unique_names():
    assert make_unique_column_names(["id", "ID", "", "line_no"], ["line_no"]) == [
        "id",
        "ID_2",
        "column_3",
        "line_no_4",
    ]


def test_reads_file_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    path.write_text("\n".join(DIRTY_FILE), encoding="utf-8-sig")
    df = read_csv(spark, str(path), {"id": "int", "d": "date"})
    assert df.dtypes == [("id", "int"), ("a", "string"), ("d", "date")]
    assert df.agg(count("id"), count("d")).first() == (5, 2)


def test_repair_merges_split_address_then_drops_trailing_empty_fields(spark):
    lines = [
        "id,address,country",
        "1,Main St, 5, rear,AA",
        "2,Elm St, 7,BB,",
        "3,Oak St, 9, CC",
    ]
    folder = make_csv_folder(
        spark, [*lines, "4,Ash St,9,DD", "5,Fir St,EE,,x", "6, 1"], repair=True
    )
    assert_same_rows(
        folder.typed_rows(),
        [(1, "Main St, 5, rear", "AA"), (2, "Elm St, 7", "BB"), (3, "Oak St, 9", " CC")]
        + [(6, " 1", None)],
    )
    assert_same_rows(
        folder.rejected_lines().select("line_no", "found_fields"), [(5, 4), (6, 5)]
    )
