"""Reading CSV files from disk: subfolders, multiline records and stray quotes (synthetic data)."""

import csv
import gzip
import io
import random

from orderlens.sources.csv_files import read_source_lines
from orderlens.sources.csv_lines import CsvFolder, read_csv
from tests.comparison import assert_same_rows
from tests.samples import make_csv_source_lines


def test_lines_are_numbered_across_split_and_compressed_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    rows = [f"row {n}" if n % 50 else "" for n in range(1, 900)]
    (tmp_path / "a +%.csv").write_text("\r\n".join(rows))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    assert_same_rows(
        read_source_lines(spark, str(tmp_path)),
        make_csv_source_lines(str(tmp_path), "a +%.csv", rows)
        + make_csv_source_lines(str(tmp_path), "b.csv.gz", "xy"),
    )


def test_same_named_files_in_subfolders_are_read_separately(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "orders.csv").write_text(
            f"id,price\n{day},2.5\n,,\n"
        )
    folder = CsvFolder.read(spark, str(tmp_path))
    assert_same_rows(folder.typed_rows(), [(1, 2.5), (2, 2.5)])
    assert_same_rows(
        folder.rejected_lines().select("file_name", "line_no"),
        [("day=1/orders.csv", 3), ("day=2/orders.csv", 3)],
    )


def test_multiline_records_are_reassembled_across_file_splits(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    notes = ["plain", "two\nlines", '\n"quoted"\n\nafter a gap,\n', 'one " quote']
    rows = [(n, notes[n % 4], notes[n // 4 % 4]) for n in range(80)]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "first", "second"), *rows])
    assert_same_rows(read_csv(spark, str(tmp_path)), rows)


def test_embedded_quotes_and_newlines_match_stdlib_csv(spark, tmp_path):
    rng = random.Random(5)

    def generate_field():
        text = "".join(
            rng.choices(['"', "a", ",", "\n", "\r\n", '12" '], k=rng.randrange(4))
        )
        needs_quotes = text.startswith('"') or set(text) & set(",\n")
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line_endings = ("\n", "\r\n")
    content = "".join(
        f"{generate_field()},{n},{generate_field()}{line_endings[n % 2]}"
        for n in range(2000)
    )
    (tmp_path / "notes.csv").write_bytes(f"first,id,last\n{content}".encode())
    lines = read_source_lines(spark, str(tmp_path), chunk_lines=7)
    parsed_df = CsvFolder.open(
        lines, str(tmp_path), missing_tokens=["NULL"]
    ).text_rows()
    assert_same_rows(parsed_df, csv.reader(io.StringIO(content, newline="")))


def test_unbalanced_quotes_do_not_merge_lines(spark, tmp_path):
    single_line_records = [
        '1,"cut short',
        "2,plain",
        '3,12" pizza',
        '4,"cut',
        '5,"a, b"',
        '6,"cut again',
    ]
    over_line_limit = ['8,"far', "9,plain", "10,plain", '11,6"']
    records = [
        "id,name",
        *single_line_records,
        '7,"two\nlines"',
        *over_line_limit,
        '12,"never closed',
        "13,last",
    ]
    (tmp_path / "items.csv").write_text("\n".join(records))
    lines = read_source_lines(spark, str(tmp_path / "items.csv"), max_record_lines=3)
    assert_same_rows(
        lines.select("file_name", "line_text"), [("items.csv", r) for r in records]
    )
