"""Formatting helpers for numbers and table rows. Numbers round half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    length,
    lit,
    regexp_replace,
    repeat,
)


def format_grouped_number(value: Column, places: int) -> Column:
    """Format a number with thousands separators, such as ``1,234.5``."""
    # Round first, because format_number uses half-even rounding.
    return format_number(F.round(value, places), places)


def format_fixed_number(value: Column, places: int = 2) -> Column:
    """Format a number with fixed decimal places and no separators, such as ``1234.50``."""
    return value.cast(f"decimal(38,{places})").cast("string")


def format_exact_number(value: Column) -> Column:
    """Format an amount without trailing fractional zeros, such as ``71.005`` or ``1100``."""
    return regexp_replace(format_number(value, 8), r",|\.?0+$", "")


def format_dollars(amount: Column, places: int = 2) -> Column:
    """Format an amount as dollars, such as ``$1,234.50`` or ``$-5.00``. Nulls propagate."""
    return concat(lit("$"), format_grouped_number(amount, places))


def text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, treating nulls as empty strings."""
    return concat_ws("", *(lit(part).cast("string") for part in parts))


def padded(value: Column, width: int) -> Column:
    """Right-pad a value with spaces to `width` characters, without truncating."""
    value = text(value)
    return concat(value, repeat(lit(" "), width - length(value)))


def format_markdown_row(*cells: Column | str) -> Column:
    """Format one row of a Markdown table. Cell contents are not escaped."""
    return text("| ", concat_ws(" | ", *(text(cell) for cell in cells)), " |")


def format_markdown_header(*titles: str) -> list[str]:
    """Return the header and delimiter rows of a left-aligned Markdown table."""
    return [f"| {' | '.join(cells)} |" for cells in (titles, [":---"] * len(titles))]
