"""Selection of the tables eligible for profiling from the feed registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit, when

from keyscout.config import Selection
from keyscout.functions.names import lowercase_join_keys, is_key_like, strip_white_space
from keyscout.functions.parsing import parse_json_scalars
from keyscout.operators.joins import join_ignoring_case, skew_join
from keyscout.schemas import TABLE_KEY
from keyscout.sources.scratch import collect_aggregates


def filter_registry(
    registry: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Filter feeds by the selected source type, table type and enabled state."""
    feeds = registry.filter(
        (col("source_type") == selection.source_type)
        & (col("table_type") == selection.table_type)
    )
    if selection.skip_disabled:
        feeds = feeds.filter("enabled IS NOT FALSE")
    return feeds.filter("enabled") if selection.enabled_only else feeds


def extract_targets(feeds: DataFrame) -> DataFrame:
    """Add each feed's table address from its JSON config, with `is_object` indicating whether parsing succeeded."""
    return feeds.select("*", parse_json_scalars(col("source_config"), TABLE_KEY))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = TABLE_KEY) -> DataFrame:
    """Drop rows with a null in any of `columns`. Empty strings are kept."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def normalize_names(df: DataFrame, columns: Sequence[str] = TABLE_KEY) -> DataFrame:
    """Trim leading and trailing whitespace from names, preserving case and inner whitespace."""
    return df.withColumns(
        {column: strip_white_space(col(column).cast("string")) for column in columns}
    )


def dedupe_targets(feeds: DataFrame) -> DataFrame:
    """Deduplicate to one row per table address, with its feed count and whether any feed is enabled."""
    return feeds.groupBy(*TABLE_KEY).agg(
        count("*").alias("feeds"),
        bool_or(col("enabled").eqNullSafe(True)).alias("any_enabled"),
    )


def filter_databases(
    targets: DataFrame, allowlist: DataFrame, case_sensitive: bool = True
) -> DataFrame:
    """Keep the rows whose database is on the allowlist."""
    join = skew_join if case_sensitive else join_ignoring_case
    return join(targets, allowlist, ["database_name"], "left_semi").select(
        *targets.columns
    )


def distinct_databases(targets: DataFrame) -> DataFrame:
    """Return the distinct database names in `targets`."""
    return targets.select("database_name").distinct()


def database_totals(targets: DataFrame) -> DataFrame:
    """Count each database's targets, targets with an enabled feed, and feeds."""
    return targets.groupBy("database_name").agg(
        count("*").alias("targets"),
        count_if("any_enabled").alias("enabled_targets"),
        F.sum("feeds").alias("feeds"),
    )


def registered_tables(
    registry: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the distinct, normalized table addresses of the selected feeds, before allowlist filtering."""
    return dedupe_targets(
        normalize_names(
            drop_incomplete(extract_targets(filter_registry(registry, selection)))
        )
    )


def rejected_feeds(
    registry: DataFrame,
    allowlist: DataFrame,
    columns: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Return the selected feeds that yield no profiled columns, each with the first applicable rejection reason."""
    join_keys = lowercase_join_keys(TABLE_KEY)
    feeds = normalize_names(
        extract_targets(filter_registry(registry, selection))
    ).withColumns(join_keys)
    databases = distinct_databases(allowlist).withColumn("is_allowed", lit(True))
    tables = (
        columns.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(
            bool_or(is_key_like("column_name", selection.key_suffixes)).alias(
                "has_keys"
            )
        )
    )
    reason = (
        when(~col("is_object"), "bad_json")
        .when(expr(" OR ".join(f"{name} IS NULL" for name in TABLE_KEY)), "incomplete")
        .when(isnull("is_allowed"), "database_not_allowed")
        .when(isnull("has_keys"), "unknown_table")
        .when(~col("has_keys"), "no_key_columns")
    )
    joined = skew_join(
        skew_join(feeds, databases, ["database_name"], "left"),
        tables,
        list(join_keys),
        "left",
    )
    return joined.select("source_config", "enabled", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def count_feeds_by_address(
    registry: DataFrame, allowlist: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Count the selected `feeds` per normalized address, including incomplete addresses, and flag `is_target`."""
    addresses = dedupe_targets(
        normalize_names(extract_targets(filter_registry(registry, selection)))
    )
    databases = distinct_databases(allowlist).withColumn("is_allowed", lit(True))
    return (
        skew_join(addresses, databases, ["database_name"], "left")
        .withColumn(
            "is_complete",
            expr(" AND ".join(f"{name} IS NOT NULL" for name in TABLE_KEY)),
        )
        .selectExpr(
            *TABLE_KEY,
            "feeds",
            "is_complete",
            "is_complete AND is_allowed IS TRUE AS is_target",
        )
    )


def stage_counts(
    registry: DataFrame, addresses: DataFrame, key_columns: DataFrame
) -> dict[str, int]:
    """Count the rows remaining after each stage, using the address counts and key columns that a run already stores.

    Only the row count is needed from the registry, and Parquet provides it in the file footers.
    """
    stages = (
        registry.selectExpr("1 AS feed_row")
        .unionByName(addresses.drop(*TABLE_KEY), allowMissingColumns=True)
        .unionByName(
            key_columns.select(*TABLE_KEY, "total_rows"), allowMissingColumns=True
        )
    )
    totals = collect_aggregates(
        stages,
        registry="count(feed_row)",
        extracted="coalesce(sum(feeds), 0)",
        complete="coalesce(sum(IF(is_complete, feeds, 0)), 0)",
        unique_targets="count_if(is_complete)",
        allowed_targets="count_if(is_target)",
        key_columns="count(table_name)",
        counted_tables="count(DISTINCT database_name, schema_name, IF(total_rows IS NULL, NULL, table_name))",
    )
    return totals.asDict()
