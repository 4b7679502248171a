"""Read CSV files as *source lines*: one row per record, with its starting line number.

Files remain splittable even though quoted fields may contain line breaks. Whether a line starts
inside a quoted field is derived from the preceding lines that contain an unescaped quote, using a
two-level prefix scan: first within each chunk of a file, then across its chunks.

A quote opens a field only at the start of the field. The field continues onto the next line only if
the next unescaped quote is a valid closing quote, followed by a comma or line ending. Any other
quote is treated as unmatched and affects only its own line. Line endings may be LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from orderlens.functions.csv_fields import (
    closes_quoted_field,
    has_unescaped_quote,
    ends_in_quoted_field,
)
from orderlens.plans.joins import broadcast_if_small
from orderlens.plans.lineage import spool
from orderlens.plans.ranking import with_presorted_position, with_position
from orderlens.sources.paths import absolute_path

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Quote pairs spanning more lines than this are treated as unmatched, which bounds the row size.
MAX_RECORD_LINES = 100_000
CHUNK_LINES = 1_000_000

_FILE_KEY_COLUMNS = ("folder", "file_name")


def with_block_metadata(df: DataFrame, folder: str) -> DataFrame:
    """Tag each row of a batch or streaming text scan with its source file and block offset.

    File names are paths relative to `folder`, so same-named files in subfolders do not collide.
    """
    # Spark percent-encodes the path but leaves plus signs literal, so escape them before decoding.
    uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    path = regexp_replace(uri, "^[^/]*:(//[^/]*)?", "")
    root = absolute_path(df.sparkSession, folder).rstrip("/")
    file_name = (
        when(path.startswith(f"{root}/"), substr(path, lit(len(root) + 2)))
        .when(path == root, root.rpartition("/")[2])
        .otherwise(path)
    )
    return df.select(
        lit(folder).alias("folder"),
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def as_source_lines(
    raw_lines: DataFrame,
    max_record_lines: int = MAX_RECORD_LINES,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Convert the output of `with_block_metadata` into source lines."""
    numbered_lines = with_presorted_position(
        raw_lines, col("block_start"), _FILE_KEY_COLUMNS, spool
    )
    lines = numbered_lines.select(
        *_FILE_KEY_COLUMNS, col("position").alias("line_no"), "line_text"
    )
    text = col("line_text")
    if not lines.filter(text.contains('"') & ends_in_quoted_field(text)).isEmpty():
        lines = _merge_multiline_records(
            lines, _find_multiline_record_spans(lines, max_record_lines, chunk_lines)
        )
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return lines.select(
        "file_name", "line_no", "folder", without_trailing_cr.alias("line_text")
    )


def read_source_lines(spark: SparkSession, path: str, **limits: int) -> DataFrame:
    """Read a CSV file or directory tree as source lines, with ``folder`` set to `path`."""
    return as_source_lines(
        with_block_metadata(spark.read.text(path, **TEXT_OPTIONS), path), **limits
    )


def _find_multiline_record_spans(
    lines: DataFrame, max_record_lines: int, chunk_lines: int
) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record."""
    quote_states = _with_quote_state(lines, chunk_lines)
    is_continuation = (col("before") == 1) & col("closes")
    boundaries = quote_states.filter(is_continuation != (col("after") == 1)).select(
        *_FILE_KEY_COLUMNS, "line_no", "after"
    )
    # Pair each record end with the preceding start. A start with no end is an unmatched quote.
    return (
        with_position(boundaries, [asc("line_no")], _FILE_KEY_COLUMNS)
        .groupBy(*_FILE_KEY_COLUMNS, col("position") + col("after"))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .filter((col("last") - col("first")).between(1, max_record_lines - 1))
    )


def _with_quote_state(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Return lines containing an unescaped quote, with the quote state ``before`` and ``after`` each.

    The state is 1 inside a quoted field and 0 outside. Each line is a transition that sets the state
    unconditionally (``sets``), toggles it (``flips``) or leaves it unchanged.
    """
    text = col("line_text")
    state_if_closed = ends_in_quoted_field(text)
    continuation_state = ends_in_quoted_field(concat(lit('"'), text))
    state_if_open = when(closes_quoted_field(text), continuation_state).otherwise(
        state_if_closed
    )
    transitions = lines.filter(has_unescaped_quote(text)).select(
        *_FILE_KEY_COLUMNS,
        "line_no",
        floor(col("line_no") / chunk_lines).alias("chunk"),
        closes_quoted_field(text).alias("closes"),
        when(state_if_open == state_if_closed, state_if_closed.cast("int")).alias(
            "sets"
        ),
        (state_if_closed & ~state_if_open).cast("int").alias("flips"),
    )
    chunk_window = Window.partitionBy(*_FILE_KEY_COLUMNS, "chunk").orderBy("line_no")
    transitions = spool(
        transitions.withColumns(_compose_quote_transitions(chunk_window))
    )

    file_window = Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy("chunk")
    chunk_transitions = transitions.groupBy(*_FILE_KEY_COLUMNS, "chunk").agg(
        *(max_by(name, "line_no").alias(name) for name in ("sets", "flips"))
    )
    entry_states = chunk_transitions.withColumns(
        _compose_quote_transitions(file_window)
    ).select(
        *_FILE_KEY_COLUMNS,
        "chunk",
        lag(coalesce("sets", "flips"), default=0).over(file_window).alias("entry"),
    )
    state_after = coalesce("sets", (col("entry") + col("flips")) % 2)
    states = transitions.join(entry_states, [*_FILE_KEY_COLUMNS, "chunk"]).withColumn(
        "after", state_after
    )
    return states.withColumn(
        "before", coalesce(lag("after").over(chunk_window), "entry")
    )


def _compose_quote_transitions(window: WindowSpec) -> dict[str, Column]:
    """Compose all quote state transitions up to and including the current row into one."""
    flip_count = F.sum("flips").over(window)
    last_reset_offset = last(col("sets") + flip_count, ignorenulls=True).over(window)
    return {"sets": (last_reset_offset + flip_count) % 2, "flips": flip_count % 2}


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    span_lines = broadcast_if_small(
        spans.select(
            *_FILE_KEY_COLUMNS,
            "first",
            explode(sequence("first", "last")).alias("line_no"),
        )
    )
    sorted_line_texts = sort_array(collect_list(struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_records = (
        lines.join(span_lines, [*_FILE_KEY_COLUMNS, "line_no"])
        .groupBy(*_FILE_KEY_COLUMNS, "first")
        .agg(array_join(sorted_line_texts, "\n").alias("line_text"))
        .withColumnRenamed("first", "line_no")
    )
    return lines.join(
        span_lines, [*_FILE_KEY_COLUMNS, "line_no"], "left_anti"
    ).unionByName(merged_records)
