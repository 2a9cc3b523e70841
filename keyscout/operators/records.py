"""Views of the landing table, in which each source row is an array of named cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    get,
    inline,
    shiftright,
)

from keyscout.config import KEY_SUFFIXES
from keyscout.functions.names import is_key_like
from keyscout.functions.values import block_key, block_bitmap, split_number_and_text
from keyscout.operators.joins import (
    bloom_might_contain,
    split_by_bloom_filter,
    with_bloom_word,
)
from keyscout.schemas import COLUMN_KEY, TABLE_KEY
from keyscout.sources.scratch import materialize


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per record, with its table key and the given columns.

    Duplicate deliveries of a record are identical, so they are detected from the ids alone. Only the duplicates and
    a few Bloom filter false positives are shuffled. All other records skip the shuffle.
    """
    projected = records.select("record_id", *TABLE_KEY, *columns)
    candidate_duplicates, unique_records = split_by_bloom_filter(
        projected, materialize(_candidate_duplicate_ids(records)), ["record_id"]
    )
    return unique_records.union(candidate_duplicates.distinct())


def _candidate_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return every duplicated `record_id` plus a few false positives, shuffling one row per block of 64 ids.

    If the ids that occur an even number of times account for all of a block's surplus rows, they are exactly the
    duplicates. Otherwise, every id present in the block is a candidate.
    """
    bit_mask = "shiftleft(1L, CAST(record_id & 63 AS INT))"
    blocks = records.groupBy(shiftright("record_id", 6).alias("block")).agg(
        expr(f"bit_or({bit_mask}) AS present"),
        expr(f"bit_or({bit_mask}) & ~bit_xor({bit_mask}) AS even"),
        expr(f"count(*) - bit_count(bit_or({bit_mask})) AS surplus"),
    )
    candidates = blocks.filter("surplus > 0").selectExpr(
        "block",
        "IF(surplus = bit_count(even), even, present) AS members",
        "explode(sequence(0, 63)) AS place",
    )
    return candidates.filter("getbit(members, place) = 1").selectExpr(
        "shiftleft(block, 6) + place AS record_id"
    )


def prune_records(records: DataFrame, required_columns: DataFrame) -> DataFrame:
    """Prune records and their cells to the tables and columns in `required_columns`, without a shuffle.

    As with `bloom_filter`, a few other tables and cells may remain as false positives.
    """
    candidates = with_bloom_word(
        records, required_columns, TABLE_KEY, ["column_name"]
    ).filter("_marks IS NOT NULL")
    return candidates.withColumn(
        "cells",
        F.filter("cells", lambda cell: bloom_might_contain(cell["column_name"])),
    ).drop("_marks")


def key_like_cells(suffixes: Sequence[str] = KEY_SUFFIXES) -> Column:
    """Filter a record's `cells` to those of key-like columns."""
    return F.filter(
        "cells", lambda cell: is_key_like(cell["column_name"], suffixes)
    ).alias("cells")


def cell_of(column_name: Column) -> Column:
    """Return the value of a record's first cell named `column_name`, or null if there is none."""
    position = array_position("cells.column_name", column_name).cast("int")
    return get("cells", position - 1)["cell_value"]


def cells(records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode records into one row per named cell, with its column key, `cell_value` and `passthrough_cols`."""
    return records.select(*TABLE_KEY, *passthrough_cols, inline("cells")).filter(
        "column_name IS NOT NULL"
    )


def explode_key_cells(
    records: DataFrame,
    *passthrough_cols: Column | str,
    suffixes: Sequence[str] = KEY_SUFFIXES,
) -> DataFrame:
    """Explode records into one row per cell of a key-like column."""
    return cells(records, *passthrough_cols).filter(
        is_key_like("column_name", suffixes)
    )


def value_counts(
    cell_rows: DataFrame, group_cols: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Count cells per group and value, including nulls."""
    return cell_rows.groupBy(*group_cols, "cell_value").agg(
        count("*").alias("cell_count")
    )


def value_sets(
    cell_rows: DataFrame, group_cols: Sequence[str] = COLUMN_KEY, *extra_aggs: Column
) -> DataFrame:
    """Build each group's value set, packed into bitmap blocks as described in `keyscout.functions.values`.

    `extra_aggs` are additional aggregates over a block's cells and may reference the `number` column.
    """
    split_cells = cell_rows.withColumns(split_number_and_text(col("cell_value")))
    return split_cells.groupBy(*group_cols, *block_key()).agg(
        block_bitmap(), *extra_aggs
    )
