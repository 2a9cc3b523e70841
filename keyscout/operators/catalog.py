"""Key catalog operators: identify the key-like columns of the target tables and flag the primary keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from keyscout.config import KEY_SUFFIXES
from keyscout.functions.names import is_key_like
from keyscout.operators.joins import join_ignoring_case
from keyscout.operators.registry import distinct_databases, filter_databases
from keyscout.operators.rows import union_all
from keyscout.schemas import COLUMN_KEY, TABLE_KEY
from keyscout.sources.inputs import empty_dataframe

# Index ids of the heap and the clustered index. Including secondary indexes would double-count rows.
BASE_INDEX_IDS = (0, 1)


def primary_key_constraints(constraints: DataFrame) -> DataFrame:
    """Return the constraint rows that belong to primary keys."""
    return constraints.filter(col("constraint_type") == "PK")


def primary_key_columns(constraints: DataFrame) -> DataFrame:
    """Return one row per column that is part of a primary key."""
    return primary_key_constraints(constraints).select(*COLUMN_KEY).distinct()


def restrict_to_targets(catalog: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter the catalog to the target tables, ignoring case. Duplicate and unknown targets have no effect."""
    return join_ignoring_case(catalog, targets, TABLE_KEY, "left_semi")


def select_key_columns(
    columns: DataFrame, suffixes: Sequence[str] = KEY_SUFFIXES
) -> DataFrame:
    """Filter to rows with a key-like column name."""
    return columns.filter(is_key_like("column_name", suffixes))


def flag_primary_keys(columns: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Add `is_pk`: 1 for columns in `primary_keys`, otherwise 0. The rows of `primary_keys` must be distinct."""
    pk_flags = primary_keys.select(*COLUMN_KEY, lit(True).alias("is_member"))
    flagged = columns.join(pk_flags, COLUMN_KEY, "left")
    return flagged.select(
        *columns.columns, isnotnull("is_member").cast("bigint").alias("is_pk")
    )


def key_catalog(
    columns: DataFrame,
    primary_keys: DataFrame,
    targets: DataFrame,
    suffixes: Sequence[str] = KEY_SUFFIXES,
) -> DataFrame:
    """Return the target tables' key-like columns with a primary key flag, preserving the catalog's casing."""
    key_columns = restrict_to_targets(
        select_key_columns(columns.select(*COLUMN_KEY), suffixes), targets
    )
    return flag_primary_keys(key_columns, primary_keys)


def primary_key_catalog(primary_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all primary key columns in the targets' databases, including those of non-target tables."""
    return filter_databases(
        primary_keys, distinct_databases(targets), case_sensitive=False
    )


def row_counts_from_statistics(statistics: DataFrame) -> DataFrame:
    """Compute each table's `total_rows` from the source's partition statistics; null if there is no usable count."""
    base_row_count = when(col("index_number").isin(*BASE_INDEX_IDS), col("row_count"))
    return statistics.groupBy(*TABLE_KEY).agg(F.sum(base_row_count).alias("total_rows"))


def attach_row_counts(columns: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Add each column's `total_rows`; null if its table has no row count."""
    return columns.join(row_counts.select(*TABLE_KEY, "total_rows"), TABLE_KEY, "left")


def union_catalogs(
    spark: SparkSession, catalogs: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union partial catalogs, keeping duplicates. If there are none, return an empty DataFrame with `schema`."""
    return union_all(catalogs) if catalogs else empty_dataframe(spark, schema)


def sort_catalog(
    catalog: DataFrame, sort_keys: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Sort the catalog by `sort_keys` in ascending code point order."""
    return catalog.orderBy(*sort_keys)
