"""Render Markdown documents from an outline of static text and computed sections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_position, col, collect_set, lit

from orderlens.functions.labels import format_markdown_header
from orderlens.plans.joins import union_all
from orderlens.plans.literals import create_literal_df


@dataclass(frozen=True)
class Section:
    """An outline placeholder for the data lines of section `name`.

    If `columns` is set, a table header precedes the lines. If the section has no data lines,
    `if_empty` is rendered instead, without the header.
    """

    name: str
    columns: Sequence[str] = ()
    if_empty: str = ""


def build_section_lines(
    name: str, df: DataFrame, position: Column, line: Column
) -> DataFrame:
    """Return one section's data lines as ``section``, ``position`` and ``line`` columns."""
    return df.select(
        lit(name).alias("section"),
        position.cast("bigint").alias("position"),
        line.alias("line"),
    )


def render(outline: Sequence[str | Section], data_lines: DataFrame) -> DataFrame:
    """Fill an outline with the output of `build_section_lines` and return the lines in order.

    `data_lines` is evaluated twice.
    """
    section_names = [part.name if isinstance(part, Section) else "" for part in outline]
    indexed_data_lines = data_lines.withColumns(
        {
            "slot": array_position(lit(section_names), col("section")),
            "is_data": lit(True),
        }
    )
    static_lines = create_literal_df(
        data_lines.sparkSession,
        _iter_static_lines(outline),
        "slot bigint, position bigint, line string, section string, needs_data boolean",
    )
    has_data = array_contains(
        data_lines.agg(collect_set("section")).scalar(), col("section")
    )
    visible_static_lines = static_lines.filter(
        col("section").isNull() | (col("needs_data") == has_data)
    )
    lines = union_all(
        [indexed_data_lines, visible_static_lines.withColumn("is_data", lit(False))]
    )
    return lines.orderBy("slot", "is_data", "position").select("line", "is_data")


def _iter_static_lines(outline: Sequence[str | Section]) -> Iterator[tuple]:
    for slot, part in enumerate(outline, start=1):
        if isinstance(part, str):
            yield slot, 0, part, None, None
            continue
        yield slot, 0, part.if_empty, part.name, False
        if part.columns:
            for position, line in enumerate(format_markdown_header(*part.columns)):
                yield slot, position, line, part.name, True
