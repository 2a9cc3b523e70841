"""Profiling and discovery on typed tables, which need neither a registry nor a landing table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from keyscout.config import DEFAULT_RUN_TIME, KEY_SUFFIXES, ScoringRules
from keyscout.functions.names import is_key_like, key_like_names, unprefixed_name
from keyscout.operators import counting, decoding, dependencies, graph
from keyscout.operators.catalog import flag_primary_keys
from keyscout.operators.matching import MatchRule
from keyscout.operators.rows import preview
from keyscout.operators.scoring import classified_matches
from keyscout.schemas import CLASS_COLUMNS, MEASURES, SCORE_COLUMNS
from keyscout.sources.scratch import materialize, resolve_output_dir
from keyscout.sources.stored import (
    SourceTable,
    folder_tables,
    list_columns,
    list_primary_keys,
    prefetch_schemas,
    read_stored,
)
from keyscout.sources.tables import replace_table

NAME_COLUMNS = ["table_name", "column_name"]

# Primary keys of the freight tables, and naming rules for their snake_case lookups.
FREIGHT_KEYS = {
    "shipments": ["shipment_id"],
    "hauliers": ["haulier_id"],
    "trailer_types": ["trailer_type_id"],
}
FREIGHT_RULES = ScoringRules(
    table_suffixes=("_types",), column_suffixes=("type_id", "code_id", "status_id")
)
FREIGHT_REQUESTS = (
    "shipments.shipment_id",
    "shipments.haulier_id",
    "shipments.haulier_id",
    "shipments.old_system_id",
    "shipments.gone_id",
    "hauliers.licence_id",
    "trailer_types.axle_class_id",
    "retired_table.retired_id",
)

# Primary keys of the shared warehouse tables, and their foreign keys as (table, column, referenced table).
SHARED_KEYS = {
    "region": ["r_regionkey"],
    "nation": ["n_nationkey"],
    "customer": ["c_custkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "orders": ["o_orderkey"],
    "lineitem": [],
    "events": ["event_id"],
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
    "pages": ["page_id"],
    "benchmark": ["item_id"],
    "labels": ["doc_id"],
    "conversations": ["conv_id"],
}
SHARED_REFERENCES = (
    ("nation", "n_regionkey", "region"),
    ("customer", "c_nationkey", "nation"),
    ("supplier", "s_nationkey", "nation"),
    ("orders", "o_custkey", "customer"),
    ("lineitem", "l_orderkey", "orders"),
    ("lineitem", "l_partkey", "part"),
    ("lineitem", "l_suppkey", "supplier"),
    ("labels", "doc_id", "documents"),
    ("documents", "doc_id", "labels"),
)

PrimaryKeys = Mapping[str, Sequence[str]]


def discover_lookups(
    spark: SparkSession,
    tables: Sequence[SourceTable],
    run_time: datetime = DEFAULT_RUN_TIME,
    suffixes: Sequence[str] = KEY_SUFFIXES,
    rules: ScoringRules = ScoringRules(),
    match_rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Profile, match, score and classify any mix of file, catalog and database tables."""
    profile = materialize(counting.profile_tables(spark, tables, run_time, suffixes))
    return classified_matches(profile, rules, match_rule)


def _select_single_schema_columns(classified: DataFrame) -> DataFrame:
    return classified.select(
        *NAME_COLUMNS,
        *MEASURES,
        "table_name_pk",
        "column_name_pk",
        *SCORE_COLUMNS,
        *CLASS_COLUMNS,
    )


def stored_table_columns(
    spark: SparkSession, data_dir: str, primary_keys: PrimaryKeys = FREIGHT_KEYS
) -> DataFrame:
    """Build a column catalog from stored table schemas, flagging key-like columns and declared primary keys."""
    tables = folder_tables(spark, data_dir, primary_keys)
    columns = flag_primary_keys(
        list_columns(spark, tables), list_primary_keys(spark, tables)
    )
    return columns.select(
        *NAME_COLUMNS,
        "ordinal",
        "data_type",
        is_key_like("column_name").alias("is_key_like"),
        "is_pk",
    )


def preview_source_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "shipments",
    columns: Sequence[str] = ("shipment_id", "haulier_id", "trailer_type_id"),
    order_by: str = "shipment_id",
    limit: int = 10,
) -> DataFrame:
    """Return the first rows of a table in key order, to check that it is readable."""
    return preview(read_stored(spark, data_dir, table), columns, limit, [order_by])


def wide_table_profile(
    spark: SparkSession,
    data_dir: str,
    table: str = "shipments",
    primary_key: Sequence[str] = ("shipment_id",),
) -> DataFrame:
    """Compute a table's row count and the exact distinct count of each key-like column in a single scan."""
    tables = folder_tables(spark, data_dir, {table: primary_key})
    return counting.profile_tables(spark, tables, DEFAULT_RUN_TIME).select(
        *NAME_COLUMNS, *MEASURES
    )


def profile_with_failures(
    spark: SparkSession, data_dir: str, requests: Sequence[str] = FREIGHT_REQUESTS
) -> DataFrame:
    """Profile the requested `table.column` names. A missing table or column fails only the affected requests."""
    column_refs = [request.split(".", 1) for request in requests]
    tables = {
        table.name: table
        for table in folder_tables(
            spark, data_dir, {name: () for name, _ in column_refs}
        )
    }
    counts = counting.column_distinct_counts(
        spark, ((tables[name], column) for name, column in column_refs)
    )
    failed = isnull("distinct_values").alias("failed")
    return counts.select(
        *NAME_COLUMNS, "total_rows", "distinct_values", failed, "error_text"
    )


def stored_tables_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    primary_keys: PrimaryKeys = FREIGHT_KEYS,
    rules: ScoringRules = FREIGHT_RULES,
) -> DataFrame:
    """Discover lookups among stored tables using the given naming rules, and publish them to `stored_lookups`."""
    classified = discover_lookups(
        spark, folder_tables(spark, data_dir, primary_keys), rules=rules
    )
    return replace_table(
        _select_single_schema_columns(classified),
        f"{resolve_output_dir(spark, output_dir)}/stored_lookups",
    )


def shared_tables_discovery(
    spark: SparkSession, data_dir: str, primary_keys: PrimaryKeys = SHARED_KEYS
) -> DataFrame:
    """Discover lookups among the shared tables, whose column names have a table prefix and may end in `key`."""
    tables = folder_tables(spark, data_dir, primary_keys)
    rule = MatchRule(match_name=unprefixed_name)
    return _select_single_schema_columns(
        discover_lookups(spark, tables, suffixes=("id", "key"), match_rule=rule)
    )


def shared_tables_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the shared tables, counting orphaned references and unused keys."""
    primary_keys = {
        name: SHARED_KEYS[name]
        for fk_table, _, pk_table in SHARED_REFERENCES
        for name in (fk_table, pk_table)
    }
    tables = {
        table.name: table for table in folder_tables(spark, data_dir, primary_keys)
    }
    prefetch_schemas(spark, list(tables.values()))
    return counting.count_orphans(
        spark,
        [
            (tables[fk_table], column, tables[pk_table])
            for fk_table, column, pk_table in SHARED_REFERENCES
        ],
    )


def unique_key_discovery(
    spark: SparkSession, data_dir: str, table: str = "shipments"
) -> DataFrame:
    """Find one- and two-column candidate keys among a table's key-like columns."""
    df = read_stored(spark, data_dir, table)
    return dependencies.find_unique_keys(df, key_like_names(df.columns))


def key_dependencies(
    spark: SparkSession, data_dir: str, table: str = "shipments"
) -> DataFrame:
    """Find functional dependencies between a table's key-like columns, which indicate denormalized lookups."""
    df = read_stored(spark, data_dir, table)
    return dependencies.find_functional_dependencies(df, key_like_names(df.columns))


def self_reference_roots(
    spark: SparkSession,
    data_dir: str,
    table: str = "shipments",
    key_col: str = "shipment_id",
    parent_col: str = "rebooked_from_id",
) -> DataFrame:
    """Resolve each row's root in a self-referencing table, reporting dangling references and cycles."""
    return graph.resolve_hierarchy_roots(
        read_stored(spark, data_dir, table), key_col, parent_col
    )


def enrich_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich shipments with trailer and haulier descriptions, and write all columns to `enriched_shipments`."""
    shipments, hauliers, trailer_types = (
        read_stored(spark, data_dir, name) for name in FREIGHT_KEYS
    )
    mappings = [
        decoding.Mapping(
            "trailer_type_id",
            trailer_types,
            "trailer_type_id",
            ["short_code", "caption"],
        ),
        decoding.Mapping("haulier_id", hauliers, "haulier_id", ["haulier_name"]),
    ]
    table = f"{resolve_output_dir(spark, output_dir)}/enriched_shipments"
    return replace_table(decoding.enrich(shipments, mappings), table).select(
        "shipment_id",
        "trailer_type_id",
        "haulier_id",
        "short_code",
        "caption",
        "haulier_name",
        "unresolved",
    )
