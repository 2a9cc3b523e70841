"""Update the stored profile from staged measurements and monitor it for changes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyscout.operators import merging, monitoring, review, staging
from keyscout.operators.scoring import classified_keys, classified_matches
from keyscout.plans.inventory import declared_primary_keys
from keyscout.schemas import INPUT_SCHEMAS
from keyscout.session import run_concurrently
from keyscout.sources.inputs import input_path, read_input
from keyscout.sources.publishing import publish_name
from keyscout.sources.scratch import materialize, resolve_output_dir, scratch_scope
from keyscout.sources.tables import (
    append_table,
    drop_table,
    replace_table,
    scan_table,
    seed_table,
    table_location,
)

FORECAST_HORIZON = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _load_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.accepted_rows(
        staging.validate_staged(read_input(spark, data_dir, "staged_profiles"))
    )


def _stage_and_quarantine(
    staged: DataFrame, output_dir: str, write_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Have `load` put the accepted rows into `profile_staging`, and store the others in `profile_quarantine`."""
    validated = materialize(staging.validate_staged(staged))
    accepted, _ = run_concurrently(
        staged.sparkSession,
        lambda: write_fn(
            staging.accepted_rows(validated), f"{output_dir}/profile_staging"
        ),
        lambda: replace_table(
            staging.rejected_rows(staged, validated), f"{output_dir}/profile_quarantine"
        ),
    )
    return accepted


def _append_new(accepted: DataFrame, table: str) -> DataFrame:
    if table_location(accepted.sparkSession, table):
        existing_keys = scan_table(
            accepted.sparkSession, table, staging.MEASUREMENT_KEY
        )
        accepted = accepted.join(
            existing_keys, staging.MEASUREMENT_KEY, "left_anti"
        ).select(*accepted.columns)
    return append_table(accepted, table)


def conform_staged_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast valid staged measurements, append them to the `profile_staging` table, and quarantine the rest.

    A measurement is skipped if the table already has one for the same column and run.
    """
    return _stage_and_quarantine(
        read_input(spark, data_dir, "staged_profiles"),
        resolve_output_dir(spark, output_dir),
        _append_new,
    )


def upsert_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all staged runs into the `profile` table, seeding it from the stored profile if it doesn't exist."""
    output_dir = resolve_output_dir(spark, output_dir)
    table = f"{output_dir}/profile"
    stored, staged = run_concurrently(
        spark,
        lambda: seed_table(read_input(spark, data_dir, "stored_profile"), table),
        lambda: _stage_and_quarantine(
            read_input(spark, data_dir, "staged_profiles"), output_dir, replace_table
        ),
    )
    merged = replace_table(merging.upsert_changed(stored, staged), table)
    drop_table(spark, f"{output_dir}/profile_staging")
    return merged


def publish_named_result(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "lookup_results",
    stored_profile: str | None = None,
    staged_profiles: str | None = None,
) -> DataFrame:
    """Publish the classified stored profile to the catalog as `name`, then republish it with the staged runs merged.

    Returns the final published result. Each input may be a catalog table or a Parquet location, and defaults to the
    table of the same name in `data_dir`.
    """
    stored, staged = (
        scan_table(
            spark,
            source or input_path(data_dir, input_name),
            schema=INPUT_SCHEMAS[input_name],
        )
        for source, input_name in (
            (stored_profile, "stored_profile"),
            (staged_profiles, "staged_profiles"),
        )
    )
    table = f"{resolve_output_dir(spark, output_dir)}/lookups"

    def publish(profile: DataFrame) -> DataFrame:
        replace_table(classified_matches(profile), table)
        return publish_name(spark, table, name)

    with scratch_scope():
        accepted = staging.accepted_rows(staging.validate_staged(staged))
        _, merged = run_concurrently(
            spark,
            lambda: publish(stored),
            lambda: materialize(merging.upsert_changed(stored, accepted)),
        )
        return publish(merged)


def profile_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each column's measures, with validity periods, to the `profile_history` table."""
    history = merging.build_version_history(_load_accepted_rows(spark, data_dir))
    return replace_table(
        history, f"{resolve_output_dir(spark, output_dir)}/profile_history"
    )


def profile_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements in which a row count or distinct count doubled or halved."""
    return monitoring.detect_count_anomalies(_load_accepted_rows(spark, data_dir))


def table_growth_forecast(
    spark: SparkSession, data_dir: str, horizon: datetime = FORECAST_HORIZON
) -> DataFrame:
    """Forecast each table's row count and size class at `horizon`."""
    return monitoring.forecast_growth(_load_accepted_rows(spark, data_dir), horizon)


def lookup_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose lookup class or flag would change if the staged measurements were merged."""
    stored = read_input(spark, data_dir, "stored_profile")
    merged = materialize(
        merging.upsert_changed(stored, _load_accepted_rows(spark, data_dir))
    )
    return review.class_changes(classified_keys(stored), classified_keys(merged))


def profile_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between the stored profile and the current source catalog."""
    return monitoring.detect_catalog_drift(
        read_input(spark, data_dir, "stored_profile"),
        read_input(spark, data_dir, "catalog_columns"),
        declared_primary_keys(spark, data_dir),
    )


def profile_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored profile for duplicate keys, failed counts and inconsistencies."""
    return monitoring.run_profile_checks(read_input(spark, data_dir, "stored_profile"))
