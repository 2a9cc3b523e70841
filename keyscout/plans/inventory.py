"""Build the key profile from the feed registry, with reports on the intermediate stages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyscout.config import DEFAULT_RUN_TIME, Selection
from keyscout.functions.times import timestamp_literal
from keyscout.operators import catalog, profiling, registry
from keyscout.operators.staging import conform_profile
from keyscout.schemas import COLUMN_KEY, TABLE_KEY
from keyscout.session import run_concurrently
from keyscout.sources.inputs import inline_targets, literal_rows, read_input
from keyscout.sources.scratch import materialize, resolve_output_dir
from keyscout.sources.tables import replace_table

# Telemetry tables as an analyst might enter them, with extra whitespace, mixed case, duplicates and a nonexistent table.
TELEMETRY_TABLES = (
    ("HubCore  ", "telemetry ", "ScanPing   "),
    ("HUBCORE", "Telemetry", "scantype"),
    ("HubCore", "telemetry", "ScanType"),
    ("HubCore", "telemetry", "SignalBand"),
    ("HubCore", "telemetry", "NoSuchTable"),
)


def read_registry(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read all feeds from the selected registry."""
    return read_input(spark, data_dir, selection.registry, like="registry")


def read_allow_list(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Return the databases that may be profiled."""
    if selection.allowed_databases is None:
        return read_input(spark, data_dir, "allowed_databases")
    return literal_rows(spark, zip(selection.allowed_databases), "database_name STRING")


def registered_addresses(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Count the registry's feeds per table address and materialize the result."""
    feeds = read_registry(spark, data_dir, selection)
    allow_list = read_allow_list(spark, data_dir, selection)
    return materialize(registry.count_feeds_by_address(feeds, allow_list, selection))


def target_key_columns(
    spark: SparkSession,
    data_dir: str,
    targets: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Return the target tables' key-like columns with primary key flags and source row counts."""
    columns = read_input(spark, data_dir, "catalog_columns")
    key_columns = catalog.key_catalog(
        columns, declared_primary_keys(spark, data_dir), targets, selection.key_suffixes
    )
    return catalog.attach_row_counts(
        key_columns,
        catalog.row_counts_from_statistics(
            read_input(spark, data_dir, "partition_stats")
        ),
    )


def declared_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every column that is part of a primary key constraint in a source database."""
    return catalog.primary_key_columns(read_input(spark, data_dir, "key_constraints"))


def registry_extract(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Extract each database feed's table address from its JSON configuration, without normalizing it."""
    feeds = registry.filter_registry(
        read_registry(spark, data_dir, selection), selection
    )
    return registry.extract_targets(feeds).select(
        "source_type", "table_type", *TABLE_KEY
    )


def registry_targets(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the cleaned list of registered tables in allowed databases."""
    tables = registry.registered_tables(
        read_registry(spark, data_dir, selection), selection
    )
    return registry.filter_databases(
        tables, read_allow_list(spark, data_dir, selection)
    )


def target_databases(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the databases a run will process, with their target table and feed counts."""
    return registry.database_totals(registry_targets(spark, data_dir, selection))


def registry_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Write the database feeds that discovery rejects, with reasons, to the `registry_quarantine` table and return them."""
    rejects = registry.rejected_feeds(
        read_registry(spark, data_dir, selection),
        read_allow_list(spark, data_dir, selection),
        read_input(spark, data_dir, "catalog_columns"),
        selection,
    )
    return replace_table(
        rejects, f"{resolve_output_dir(spark, output_dir)}/registry_quarantine"
    )


def stage_counts(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the row count after each stage between the registry and the key catalog."""
    addresses = registered_addresses(spark, data_dir, selection)
    key_columns = target_key_columns(
        spark, data_dir, addresses.filter("is_target"), selection
    )
    counts = registry.stage_counts(
        read_registry(spark, data_dir, selection), addresses, key_columns
    )
    return literal_rows(spark, counts.items(), "stage STRING, row_count BIGINT")


def key_catalog_row_counts(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the registered tables' key-like columns with primary key flags and source row counts."""
    return target_key_columns(
        spark, data_dir, registry_targets(spark, data_dir, selection), selection
    )


def listed_key_catalog(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[tuple[str, str, str]] = TELEMETRY_TABLES,
) -> DataFrame:
    """Return the key-like columns and primary key flags for an explicit list of tables, sorted by name."""
    targets = registry.normalize_names(inline_targets(spark, tables))
    columns = read_input(spark, data_dir, "catalog_columns")
    return catalog.sort_catalog(
        catalog.key_catalog(columns, declared_primary_keys(spark, data_dir), targets)
    )


def primary_key_catalog(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return all primary key columns in databases that have a registered table."""
    targets = registry_targets(spark, data_dir, selection)
    return catalog.primary_key_catalog(
        declared_primary_keys(spark, data_dir), targets
    ).select(*COLUMN_KEY)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's ingested record count with the row count in the source statistics."""
    statistics = read_input(spark, data_dir, "partition_stats")
    return profiling.table_row_counts(
        statistics, read_input(spark, data_dir, "source_records")
    )


def profile_keys(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime,
    selection: Selection = Selection(),
    counter: profiling.DistinctCounter = profiling.count_exactly,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Profile the key-like columns of the registered tables, or of already persisted `targets` if given.

    The catalog and the source records are read concurrently.
    """
    if targets is None:
        targets = materialize(
            registry_targets(spark, data_dir, selection).select(*TABLE_KEY)
        )
    records = read_input(spark, data_dir, "source_records")
    if selection.extracted_before:
        records = records.filter(
            records["extracted_at"] < timestamp_literal(selection.extracted_before)
        )
    distinct_counts, key_columns = run_concurrently(
        spark,
        lambda: materialize(
            profiling.landed_distinct_counts(
                records, targets, selection.key_suffixes, counter
            )
        ),
        lambda: materialize(target_key_columns(spark, data_dir, targets, selection)),
    )
    return conform_profile(
        profiling.attach_distinct_counts(key_columns, distinct_counts), run_time
    )


def key_profile(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    selection: Selection = Selection(),
) -> DataFrame:
    """Compute row counts and exact distinct counts for all key-like columns of the registered tables."""
    profile = materialize(profile_keys(spark, data_dir, run_time, selection))
    profiling.log_failed_counts(profile)
    return profile
