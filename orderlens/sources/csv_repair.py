"""Repair CSV lines that have too many fields.

The sales system's export has two known defects: unquoted commas in addresses, and trailing commas
on some lines. Both can be repaired unambiguously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    size,
    transform,
    when,
)

ADDRESS_HEADERS = ("address", "shipAddress")


def find_column_position(header: Column, names: Sequence[str]) -> Column:
    """Return the 1-based position of the first header field in `names`, or null if none match."""
    is_match = transform(header, lambda name: name.isin(*names))
    return nullif(array_position(is_match, True).cast("int"), lit(0))


def repair_fields(fields: Column, header: Column) -> Column:
    """Reduce `fields` to the header's field count, or return null if the line cannot be repaired.

    While there are too many fields, the field after the address is merged into it if it starts with
    a space. Extra trailing fields are then dropped if they are empty.
    """
    header_size = size(header)
    address_pos = find_column_position(header, ADDRESS_HEADERS)
    extra_fields = F.slice(fields, address_pos + 1, size(fields) - header_size)
    is_address_part = transform(extra_fields, lambda field: field.startswith(" "))
    part_count = array_position(array_append(is_address_part, False), False).cast("int")
    merged_fields = concat(
        F.slice(fields, 1, address_pos - 1),
        array(array_join(F.slice(fields, address_pos, part_count), ",")),
        F.slice(fields, address_pos + part_count, size(fields)),
    )
    repaired_fields = coalesce(merged_fields, fields)
    trailing_text = concat_ws(
        "", F.slice(repaired_fields, header_size + 1, size(fields))
    )
    return when(trailing_text == "", F.slice(repaired_fields, 1, header_size))
