"""Lenient CSV parsing that accounts for every input line.

This module operates on a DataFrame of *source lines*: ``file_name``, ``line_no``, ``folder`` and
``line_text``. All files in a folder share one header. Lines with more fields than the header are
rejected, shorter lines are padded with nulls, and empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    size,
    when,
    zeroifnull,
)

from orderlens.functions.csv_fields import (
    MISSING_TOKENS,
    field_count,
    is_number,
    null_if_missing,
    parse_strict,
    split_fields,
)
from orderlens.plans.joins import broadcast_if_small
from orderlens.sources.csv_files import read_source_lines
from orderlens.sources.csv_repair import repair_fields

SOURCE_LINES_SCHEMA = (
    "file_name string, line_no bigint, folder string, line_text string"
)

# Default type for a column with no non-null values.
EMPTY_COLUMN_TYPE = "double"


def extract_folder_headers(lines: DataFrame) -> DataFrame:
    """Return each ``folder`` with its ``header``, parsed from line 1 of its first file."""
    first_lines = lines.filter(col("line_no") == 1)
    header_lines = first_lines.groupBy("folder").agg(
        min_by("line_text", "file_name").alias("text")
    )
    return header_lines.select("folder", split_fields(col("text")).alias("header"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split data lines into fields and flag those that exceed their ``expected_fields``."""
    text = col("line_text")
    return lines.filter((col("line_no") != 1) & (text != "")).withColumns(
        {
            "fields": split_fields(text),
            "is_rejected": field_count(text) > col("expected_fields"),
        }
    )


def split_all_folders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Apply `split_lines` to every folder listed in `headers`."""
    field_counts = headers.select("folder", size("header").alias("expected_fields"))
    return split_lines(lines.join(broadcast_if_small(field_counts), "folder"))


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return lines with too many fields, with their location and expected and actual counts."""
    return parsed_df.filter("is_rejected").select(
        "file_name",
        "line_no",
        "folder",
        col("expected_fields").cast("bigint"),
        size("fields").cast("bigint").alias("found_fields"),
        "line_text",
    )


def infer_column_types(
    parsed_df: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Infer the narrowest type that fits all accepted lines, per ``folder`` and ``ordinal``."""
    padding = array_repeat(lit(""), col("expected_fields") - size("fields"))
    fields = parsed_df.filter(~col("is_rejected")).select(
        "folder", posexplode(concat("fields", padding)).alias("index", "field")
    )
    values = fields.select(
        "folder",
        (col("index") + 1).cast("bigint").alias("ordinal"),
        null_if_missing(col("field"), missing_tokens).alias("value"),
    )
    value = col("value")
    type_rank = (
        when(parse_strict(value, "bigint").isNotNull(), 0)
        .when(is_number(value), 1)
        .when(value.isNotNull(), 2)
    )
    data_type = get(lit(["bigint", "double", "string"]), F.max(type_rank))
    return values.groupBy("folder", "ordinal").agg(
        data_type.alias("data_type"),
        count(value).alias("value_count"),
        count_if(value.isNull()).alias("missing_count"),
    )


def infer_schema(
    lines: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Return the inferred type and the non-null and null counts for each folder's columns."""
    headers = extract_folder_headers(lines)
    columns = headers.select(
        "folder", posexplode("header").alias("index", "column_name")
    )
    columns = columns.withColumn("ordinal", (col("index") + 1).cast("bigint"))
    types = infer_column_types(split_all_folders(lines, headers), missing_tokens)
    return columns.join(types, ["folder", "ordinal"], "left").select(
        "folder",
        "ordinal",
        "column_name",
        coalesce("data_type", lit(EMPTY_COLUMN_TYPE)).alias("data_type"),
        zeroifnull("value_count").alias("value_count"),
        zeroifnull("missing_count").alias("missing_count"),
    )


def make_unique_column_names(
    header: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Build unique column names from a header, numbering blanks and suffixing duplicates."""
    used_names = {name.lower() for name in reserved}
    names = []
    for ordinal, field in enumerate(header, start=1):
        name = field or f"column_{ordinal}"
        while name.lower() in used_names:
            name = f"{name}_{ordinal}"
        used_names.add(name.lower())
        names.append(name)
    return names


class MissingHeaderError(LookupError):
    """Raised when no file in a folder has a header line."""


@dataclass(frozen=True)
class CsvFolder:
    """The CSV files in one folder, read as a single table.

    With `repair`, a line with too many fields is rejected only if `repair_fields` cannot fix it.
    """

    lines: DataFrame
    header: Sequence[str]
    missing_tokens: Sequence[str] = MISSING_TOKENS
    repair: bool = False

    @classmethod
    def open(cls, lines: DataFrame, folder: str, **options) -> CsvFolder:
        """Filter the source lines to one folder and read its header."""
        folder_lines = lines.filter(col("folder") == folder)
        header_row = extract_folder_headers(folder_lines).first()
        if header_row is None:
            raise MissingHeaderError(f"No file with a header line in {folder}")
        return cls(folder_lines, header_row.header, **options)

    @classmethod
    def read(cls, spark: SparkSession, path: str, **options) -> CsvFolder:
        """Read a CSV file, or a folder of them recursively. Quoted fields may span lines."""
        return cls.open(read_source_lines(spark, path), path, **options)

    def rejected_lines(self) -> DataFrame:
        """Return the lines rejected for having too many fields."""
        return rejected_lines(self._split())

    def text_rows(self, *provenance_cols: str) -> DataFrame:
        """Return accepted rows with `provenance_cols`, then one string column per header field."""
        return self.rows({}, *provenance_cols)

    def typed_rows(self, expected_types: Mapping[str, str] | None = None) -> DataFrame:
        """Return accepted rows with column types inferred from all their values.

        A column in `expected_types` stays a string unless its inferred type matches exactly. This
        preserves codes with leading zeros, and long IDs in a column with a stray fractional value.
        """
        type_rows = infer_column_types(self._split(), self.missing_tokens).collect()
        types_by_ordinal = {row.ordinal: row.data_type for row in type_rows}
        types = {}
        for ordinal, name in enumerate(make_unique_column_names(self.header), start=1):
            inferred_type = types_by_ordinal.get(ordinal) or EMPTY_COLUMN_TYPE
            if (expected_types or {}).get(name, inferred_type) == inferred_type:
                types[name] = inferred_type
        return self.rows(types)

    def rows(self, types: Mapping[str, str], *provenance_cols: str) -> DataFrame:
        """Return accepted rows parsed according to `types`. Unlisted columns stay strings."""
        columns = []
        for index, name in enumerate(
            make_unique_column_names(self.header, provenance_cols)
        ):
            text = null_if_missing(get("fields", index), self.missing_tokens)
            columns.append(parse_strict(text, types.get(name, "string")).alias(name))
        return (
            self._split().filter(~col("is_rejected")).select(*provenance_cols, *columns)
        )

    def _split(self) -> DataFrame:
        parsed_df = split_lines(
            self.lines.withColumn("expected_fields", lit(len(self.header)))
        )
        if not self.repair:
            return parsed_df
        repaired_fields = repair_fields(col("fields"), lit(list(self.header)))
        fields = coalesce(when(col("is_rejected"), repaired_fields), "fields")
        # Use a generator so Spark does not inline the repair into later filters and re-evaluate it.
        repaired_df = parsed_df.withColumn("fields", explode(array(fields)))
        return repaired_df.withColumn("is_rejected", size("fields") > len(self.header))


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV file or folder leniently, inferring column types if `types` is not given."""
    folder = CsvFolder.read(spark, path, missing_tokens=missing_tokens)
    return folder.typed_rows() if types is None else folder.rows(types)
