"""Maintain curated relationships: select the latest entries, validate them, detect conflicts and propose new ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from keyscout.config import ScoringRules
from keyscout.functions.names import lowercase_join_keys, alias_columns
from keyscout.functions.parsing import is_non_empty, payload_columns
from keyscout.functions.scoring import size_class
from keyscout.functions.times import timestamp_literal
from keyscout.operators.catalog import primary_key_constraints
from keyscout.operators.joins import join_ignoring_case, many_to_many_join, skew_join
from keyscout.operators.merging import add_missing_columns
from keyscout.operators.registry import drop_incomplete
from keyscout.operators.review import lookup_keys
from keyscout.schemas import (
    COLUMN_KEY,
    CURATED_KEY,
    CURATED_TABLE,
    RELATIONSHIP_KEY,
    NAME_KEY,
    PAYLOAD_COLUMN,
    PK_KEY,
    FK_KEY,
    RELATIONSHIPS_SCHEMA,
    SCHEMA_KEY,
    TABLE_KEY,
)
from keyscout.sources.scratch import materialize


def distinct_links(relationships: DataFrame) -> DataFrame:
    """Return the distinct links that have all eight relationship key columns populated."""
    return (
        drop_incomplete(relationships, RELATIONSHIP_KEY)
        .select(*RELATIONSHIP_KEY)
        .distinct()
    )


def current_relationships(relationships: DataFrame) -> DataFrame:
    """Return the most recently changed entry for each link, breaking ties by the greatest payload."""
    entry = struct(
        coalesce("updated_at", "created_at").alias("changed_at"), PAYLOAD_COLUMN
    )
    return (
        drop_incomplete(relationships, RELATIONSHIP_KEY)
        .groupBy(*RELATIONSHIP_KEY)
        .agg(F.max(entry).alias("latest"), count("*").alias("entries"))
        .select(
            *RELATIONSHIP_KEY,
            f"latest.{PAYLOAD_COLUMN}",
            "latest.changed_at",
            "entries",
        )
    )


def _with_catalog_match_flag(
    df: DataFrame,
    key_columns: Sequence[str],
    catalog_df: DataFrame,
    flag: str,
    exact: bool,
) -> DataFrame:
    """Add a boolean `flag` column indicating whether the column identified by `key_columns` is in the catalog.

    Matching is case-sensitive only if `exact` is true.
    """
    normalize = col if exact else lower
    join_keys = [f"_{name}" for name in COLUMN_KEY]
    known_df = catalog_df.select(
        *(normalize(name).alias(key) for name, key in zip(COLUMN_KEY, join_keys))
    ).distinct()
    keyed_df = df.withColumns(
        {key: normalize(name) for name, key in zip(key_columns, join_keys)}
    )
    joined_df = skew_join(
        keyed_df, known_df.withColumn(flag, lit(True)), join_keys, "left"
    )
    return joined_df.select(*df.columns, isnotnull(flag).alias(flag))


def validate_relationships(
    relationships: DataFrame, columns_df: DataFrame, primary_keys_df: DataFrame
) -> DataFrame:
    """Validate each distinct link against the source catalog. `verdict` is the first failed check, or 'ok'."""
    links_df = relationships.groupBy(*RELATIONSHIP_KEY).agg(count("*").alias("entries"))
    links_df = _with_catalog_match_flag(
        links_df, FK_KEY, columns_df, "column_known", exact=False
    )
    links_df = _with_catalog_match_flag(
        links_df, CURATED_KEY, columns_df, "key_known", exact=False
    )
    links_df = _with_catalog_match_flag(
        links_df, CURATED_KEY, primary_keys_df, "key_is_primary", exact=False
    )
    links_df = _with_catalog_match_flag(
        links_df, FK_KEY, columns_df, "column_exact", exact=True
    )
    links_df = _with_catalog_match_flag(
        links_df, CURATED_KEY, columns_df, "key_exact", exact=True
    )
    verdict = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in RELATIONSHIP_KEY)),
            "incomplete",
        )
        .when(~col("column_known"), "unknown_fk_column")
        .when(~col("key_known"), "unknown_pk_column")
        .when(~col("key_is_primary"), "not_primary_key")
        .when(~(col("column_exact") & col("key_exact")), "wrong_case")
        .otherwise("ok")
    )
    return links_df.select(*RELATIONSHIP_KEY, "entries", verdict.alias("verdict"))


def listed_payload_columns(relationships: DataFrame) -> DataFrame:
    """Return each lookup table's payload columns, with the number of `entries` that list each one."""
    payload_df = drop_incomplete(relationships, CURATED_TABLE).select(
        *CURATED_TABLE, explode(payload_columns(PAYLOAD_COLUMN)).alias("payload_column")
    )
    return payload_df.groupBy(*payload_df.columns).agg(count("*").alias("entries"))


def check_payload_columns(relationships: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Check whether each payload column exists in its lookup table."""
    key_columns = [*CURATED_TABLE, "payload_column"]
    payload_df = _with_catalog_match_flag(
        listed_payload_columns(relationships),
        key_columns,
        columns_df,
        "is_exact",
        exact=True,
    )
    payload_df = _with_catalog_match_flag(
        payload_df, key_columns, columns_df, "is_known", exact=False
    )
    verdict = (
        when(col("is_exact"), "ok")
        .when(col("is_known"), "wrong_case")
        .otherwise("unknown")
    )
    return payload_df.select(*key_columns, "entries", verdict.alias("verdict"))


def conflicting_mappings(relationships: DataFrame) -> DataFrame:
    """Return lookup keys whose entries list different payload column sets, with the sets' union and intersection."""
    column_sets_df = (
        drop_incomplete(relationships, [*CURATED_KEY, PAYLOAD_COLUMN])
        .select(
            *CURATED_KEY, sort_array(payload_columns(PAYLOAD_COLUMN)).alias("names")
        )
        .distinct()
    )
    # Count sets per column name first, so each key collects only its distinct names, which the output needs anyway.
    name_counts_df = (
        column_sets_df.select(
            *CURATED_KEY, posexplode("names").alias("position", "name")
        )
        .groupBy(*CURATED_KEY, "name")
        .agg(count("*").alias("sets"), expr("count_if(position = 0) AS sets_begun"))
    )
    variants_df = name_counts_df.groupBy(*CURATED_KEY).agg(
        F.sum("sets_begun").alias("variants"),
        sort_array(collect_list(struct("name", "sets"))).alias("names"),
    )
    common_columns = F.filter("names", lambda entry: entry["sets"] == col("variants"))
    return variants_df.filter("variants > 1").select(
        *CURATED_KEY,
        "variants",
        array_join("names.name", ",").alias("all_columns"),
        array_join(common_columns["name"], ",").alias("common_columns"),
    )


def unregistered_lookups(
    relationships: DataFrame, registered_df: DataFrame
) -> DataFrame:
    """Return the curated lookup tables that no feed extracts, with their names lowercased."""
    lookups_df = (
        drop_incomplete(relationships, CURATED_TABLE)
        .groupBy(*(lower(name).alias(name) for name in CURATED_TABLE))
        .agg(
            count("*").alias("entries"),
            count_if(is_non_empty(PAYLOAD_COLUMN)).alias("filled_entries"),
        )
    )
    return lookups_df.join(
        registered_df.select(*lowercase_join_keys(TABLE_KEY).values()).toDF(
            *CURATED_TABLE
        ),
        CURATED_TABLE,
        "left_anti",
    )


def outgrown_lookups(
    relationships: DataFrame, counts_df: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return curated lookup tables whose current row count is in a larger size class than any entry recorded."""
    curated_df = relationships.groupBy(*CURATED_TABLE).agg(
        count("*").alias("entries"), F.max("row_count").alias("curated_rows")
    )
    current_df = counts_df.select(*TABLE_KEY, "total_rows").toDF(
        *CURATED_TABLE, "current_rows"
    )
    size_classes = {
        f"{side}_size_class": size_class(col(f"{side}_rows"), rules)
        for side in ("curated", "current")
    }
    comparison_df = curated_df.join(current_df, CURATED_TABLE).withColumns(size_classes)
    return comparison_df.filter(
        "current_rows > curated_rows AND current_size_class <> curated_size_class"
    )


def propose_relationships(
    profile_df: DataFrame,
    keys_df: DataFrame,
    columns_df: DataFrame,
    constraints_df: DataFrame,
    created_at: datetime,
) -> DataFrame:
    """Propose a curated entry, with no payload, for each column whose name matches another table's lookup key."""
    lookups_df = materialize(
        lookup_keys(keys_df)
        .select(*PK_KEY, "total_rows_pk")
        .toDF(*COLUMN_KEY, "row_count")
    )
    constraint_names_df = (
        primary_key_constraints(constraints_df)
        .groupBy(*COLUMN_KEY)
        .agg(F.min("constraint_name").alias("pk_name"))
    )
    sorted_columns = sort_array(collect_list(struct("ordinal", "column_name")))
    table_columns_df = (
        skew_join(
            columns_df, lookups_df.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_semi"
        )
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("column_count"),
            array_join(sorted_columns["column_name"], ",").alias("columns_name"),
        )
    )
    lookup_metadata_df = (
        skew_join(
            lookups_df.join(constraint_names_df, COLUMN_KEY, "left"),
            table_columns_df,
            TABLE_KEY,
            "left",
        )
        .fillna(0, ["column_count"])
        .withColumnRenamed("table_name", "lookup_table")
    )
    pairs_df = many_to_many_join(
        profile_df.select(*COLUMN_KEY).distinct(),
        materialize(lookup_metadata_df),
        NAME_KEY,
    )
    proposals_df = pairs_df.filter("table_name <> lookup_table").select(
        *alias_columns(COLUMN_KEY, FK_KEY),
        *alias_columns([*SCHEMA_KEY, "lookup_table", "column_name"], CURATED_KEY),
        "pk_name",
        "row_count",
        "column_count",
        "columns_name",
        timestamp_literal(created_at).alias("created_at"),
    )
    return add_missing_columns(proposals_df, RELATIONSHIPS_SCHEMA).select(
        *StructType.fromDDL(RELATIONSHIPS_SCHEMA).names
    )


def filter_new_links(proposals_df: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return the proposals whose link is not already in `relationships`, compared case-insensitively."""
    return join_ignoring_case(
        proposals_df, relationships, RELATIONSHIP_KEY, "left_anti"
    ).select(*proposals_df.columns)
