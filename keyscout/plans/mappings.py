"""Validate, extend and apply the curated relationships."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyscout.config import DEFAULT_RUN_TIME
from keyscout.operators import curation, decoding
from keyscout.operators.catalog import row_counts_from_statistics
from keyscout.operators.registry import registered_tables
from keyscout.operators.scoring import classified_keys
from keyscout.plans.inventory import declared_primary_keys
from keyscout.schemas import RELATIONSHIP_KEY, RELATIONSHIPS_SCHEMA
from keyscout.session import run_concurrently, small_tasks
from keyscout.sources.inputs import read_input
from keyscout.sources.scratch import materialize, resolve_output_dir
from keyscout.sources.tables import new_version, replace_table, seed_table
from keyscout.sources.tsv import read_tsv, write_tsv


def _read_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "relationships")


def current_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest curated record for each relationship."""
    return curation.current_relationships(_read_relationships(spark, data_dir))


def validate_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each curated relationship against the source catalog."""
    columns = read_input(spark, data_dir, "catalog_columns")
    primary_keys = declared_primary_keys(spark, data_dir)
    return curation.validate_relationships(
        _read_relationships(spark, data_dir), columns, primary_keys
    )


def payload_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each curated payload column exists in its lookup table."""
    columns = read_input(spark, data_dir, "catalog_columns")
    return curation.check_payload_columns(_read_relationships(spark, data_dir), columns)


def conflicting_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys whose mappings specify conflicting payload columns."""
    return curation.conflicting_mappings(_read_relationships(spark, data_dir))


def unregistered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated lookup tables whose mappings cannot be applied because no feed extracts them."""
    registered = registered_tables(read_input(spark, data_dir, "registry"))
    return curation.unregistered_lookups(
        _read_relationships(spark, data_dir), registered
    )


def outgrown_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup tables that have grown into a larger size class since they were curated."""
    row_counts = row_counts_from_statistics(
        read_input(spark, data_dir, "partition_stats")
    )
    return curation.outgrown_lookups(_read_relationships(spark, data_dir), row_counts)


def merge_proposed_relationships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert newly discovered relationships into the `relationships` table and return the inserted rows.

    The table is seeded from the curated input. Only missing relationships are inserted, so reruns are idempotent.
    Each run's inserts are committed atomically.
    """
    table = f"{resolve_output_dir(spark, output_dir)}/relationships"
    profile, columns, constraints = (
        read_input(spark, data_dir, name)
        for name in ("stored_profile", "catalog_columns", "key_constraints")
    )
    existing, proposals = run_concurrently(
        spark,
        lambda: seed_table(_read_relationships(spark, data_dir), table),
        lambda: curation.propose_relationships(
            profile, classified_keys(profile), columns, constraints, run_time
        ),
    )
    inserts = materialize(curation.filter_new_links(proposals, existing))
    replace_table(existing.unionByName(inserts), table)
    return inserts.select(
        *RELATIONSHIP_KEY,
        "pk_name",
        "row_count",
        "column_count",
        "columns_name",
        "created_at",
    )


def lookup_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage of each curated lookup code, including unused and unknown codes."""
    records = read_input(spark, data_dir, "source_records")
    with small_tasks(records):
        return materialize(
            decoding.code_usage(records, _read_relationships(spark, data_dir))
        )


def decode_lookup_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every mapped code in the landed records and write the values to the `decoded_values` table."""
    records = read_input(spark, data_dir, "source_records")
    with small_tasks(records):
        decoded = decoding.decode_values(records, _read_relationships(spark, data_dir))
        return replace_table(
            decoded, f"{resolve_output_dir(spark, output_dir)}/decoded_values"
        )


def relationships_tsv_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the relationships as TSV files to `relationships_tsv` and read them back.

    Lines that don't match the schema are quarantined in the `relationships_tsv_quarantine` table.
    """
    export_path = f"{resolve_output_dir(spark, output_dir)}/relationships_tsv"
    with new_version(spark, export_path) as version_dir:
        write_tsv(_read_relationships(spark, data_dir), version_dir)
    valid_rows, malformed_rows = read_tsv(spark, version_dir, RELATIONSHIPS_SCHEMA)
    replace_table(malformed_rows, f"{export_path}_quarantine")
    return valid_rows
