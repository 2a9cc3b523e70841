"""Lossless bitmap encoding for sets of key values.

Each value is encoded as a `number` where possible, otherwise as `text`. A set is stored as (`block`, `text`,
`members`) rows: 64 consecutive numbers share a block, with one bit each in the `members` bitmap, while each string
gets its own row. Keys are mostly consecutive integers, so exact distinct counts and overlaps shuffle up to 64 times
fewer rows than there are values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from keyscout.functions.names import quoted

BLOCK_KEY = ["block", "text"]

# Reserved block for strings. It cannot collide with numeric block ids, which use only 58 bits.
TEXT_BLOCK = 2**62
MAX_LONG_DIGITS = 18


def split_number_and_text(value: Column) -> dict[str, Column]:
    """Encode a string as `number` (canonical unsigned integers only) or `text`, so '7', '07' and '+7' stay distinct."""
    is_number = value.rlike(rf"^(?:0|[1-9][0-9]{{0,{MAX_LONG_DIGITS - 1}}})\z")
    return {
        "number": when(is_number, value.cast("bigint")),
        "text": when(~is_number, value),
    }


def number_sql(field: StructField) -> str | None:
    """Return SQL that maps a typed column one-to-one to 64-bit integers, or None if the type is unsupported."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (IntegralType, BooleanType)):
        return f"CAST({name} AS BIGINT)"
    if isinstance(data_type, DecimalType) and data_type.precision <= MAX_LONG_DIGITS:
        return f"CAST({name} * {10**data_type.scale} AS BIGINT)"
    if isinstance(data_type, DateType):
        return f"CAST(unix_date({name}) AS BIGINT)"
    if isinstance(data_type, TimestampType):
        return f"unix_micros({name})"
    return None


def text_sql(field: StructField) -> str:
    """Return SQL that maps a typed column one-to-one to strings."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"IF({name} = 0, '0.0', CAST({name} AS STRING))"
    if isinstance(data_type, BinaryType):
        return f"hex({name})"
    if isinstance(data_type, (ArrayType, StructType)):
        return f"to_json({name})"
    if isinstance(data_type, MapType):
        return f"to_json(array_sort(map_entries({name})))"
    return f"CAST({name} AS STRING)"


def block_key() -> list[Column]:
    """Return grouping columns that assign a row's `number` or `text` to a block. `text` is null only for null input."""
    return [
        expr(f"coalesce(shiftright(number, 6), {TEXT_BLOCK}L) AS block"),
        expr("IF(number IS NULL, text, '') AS text"),
    ]


def block_bitmap() -> Column:
    """Aggregate a block's values into a bitmap. Nulls set no bits."""
    bit_expr = (
        "coalesce(shiftleft(1L, CAST(number & 63 AS INT)), IF(text IS NULL, 0L, 1L))"
    )
    return expr(f"bit_or({bit_expr}) AS members")


def value_count(bitmap: Column | str = "members") -> Column:
    """Count the values in a group of blocks by summing the set bits of their bitmaps."""
    return F.sum(bit_count(bitmap))
