"""Helpers for cleaning, matching and normalizing table and column names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

from keyscout.config import KEY_SUFFIXES

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(name: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return btrim(name, lit(WHITESPACE))


def ends_with_any(name: Column, suffixes: Sequence[str]) -> Column:
    """Check whether the name ends with any of the suffixes (case-sensitive)."""
    return reduce(or_, (name.endswith(suffix) for suffix in suffixes), lit(False))


def is_key_like(name: Column | str, suffixes: Sequence[str] = KEY_SUFFIXES) -> Column:
    """Check whether a column name has a key suffix, ignoring case: `TicketId`, `UUID` and `IsValid` all match."""
    return ends_with_any(lower(name), [suffix.lower() for suffix in suffixes])


def key_like_names(
    names: Sequence[str], suffixes: Sequence[str] = KEY_SUFFIXES
) -> list[str]:
    """Return the column names that have a key suffix, ignoring case."""
    lowercase_suffixes = tuple(suffix.lower() for suffix in suffixes)
    return [name for name in names if name.lower().endswith(lowercase_suffixes)]


def quoted(name: str) -> str:
    """Quote a column name as a Spark identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(names: Sequence[str], new_names: Sequence[str]) -> list[Column]:
    """Alias each column in `names` to the corresponding entry in `new_names`."""
    return [
        col(name).alias(new_name)
        for name, new_name in zip(names, new_names, strict=True)
    ]


def lowercase_join_keys(names: Sequence[str]) -> dict[str, Column]:
    """Return lowercased columns for case-insensitive joins, keyed by temporary column name."""
    return {f"_folded_{name}": lower(name) for name in names}


def exact_name(table: Column, column: Column) -> Column:
    """Use the column name unchanged as the match key."""
    return column


def unprefixed_name(table: Column, column: Column) -> Column:
    """Build a match key by stripping a one-letter table prefix, so `n_regionkey` matches `r_regionkey`."""
    return regexp_replace(column, r"^\p{L}_", "")


def normalized_name(table: Column, column: Column) -> Column:
    """Build a match key that ignores naming style: `depot_id`, `DepotID` and `Depot.Id` all become `depotid`."""
    table, column = (replace(lower(name), lit("_")) for name in (table, column))
    return when(column == "id", concat(table, column)).otherwise(column)
