"""Apply lookup mappings to resolve codes to the attributes of their lookup rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    bool_or,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from keyscout.functions.names import quoted, alias_columns
from keyscout.functions.parsing import payload_columns
from keyscout.operators.curation import current_relationships, distinct_links
from keyscout.operators.joins import lookup_join, bloom_filter, skew_join
from keyscout.operators.records import (
    cell_of,
    cells,
    prune_records,
    deduplicate_records,
    value_counts,
)
from keyscout.schemas import (
    COLUMN_KEY,
    CURATED_KEY,
    RELATIONSHIP_KEY,
    PAYLOAD_COLUMN,
    FK_KEY,
    TABLE_KEY,
)
from keyscout.sources.scratch import materialize


@dataclass(frozen=True)
class Mapping:
    """A lookup join that adds the `payload` columns of the `lookup` row whose `key` equals the foreign key `column`."""

    column: str
    lookup: DataFrame
    key: str
    payload: Sequence[str]


def enrich(df: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    """Apply lookup mappings to a typed table. `unresolved` counts each row's unmatched non-null foreign keys.

    Rows are never dropped or duplicated: if a lookup has duplicate keys, the greatest payload is used.
    """
    added_columns = [name for mapping in mappings for name in mapping.payload]
    if (
        len({*added_columns, *df.columns, "unresolved"})
        < len(added_columns) + len(df.columns) + 1
    ):
        raise ValueError(
            f"the added columns {added_columns} clash with each other or with the table's own"
        )

    enriched_df = df.withColumn("unresolved", lit(0))
    for mapping in mappings:
        foreign_key = col(quoted(mapping.column))
        lookup_key = col(quoted(mapping.key))
        join_key_type = (
            df.select(foreign_key)
            .union(mapping.lookup.select(lookup_key))
            .schema[0]
            .dataType
        )
        payloads_df = mapping.lookup.groupBy(
            lookup_key.cast(join_key_type).alias("_code")
        ).agg(F.max(struct(*map(quoted, mapping.payload))).alias("_payload"))
        enriched_df = (
            lookup_join(
                enriched_df.withColumn("_code", foreign_key.cast(join_key_type)),
                payloads_df,
                ["_code"],
                "left",
            )
            .withColumn(
                "unresolved",
                expr(
                    "unresolved + CAST(_code IS NOT NULL AND _payload IS NULL AS INT)"
                ),
            )
            .select("*", "_payload.*")
            .drop("_code", "_payload")
        )
    return enriched_df.select(*map(quoted, [*df.columns, *added_columns]), "unresolved")


def column_roles(links_df: DataFrame) -> DataFrame:
    """Return each linked column with its curated key and an `is_key` flag that is true for the key column itself."""
    fk_df = links_df.select(
        *alias_columns(FK_KEY, COLUMN_KEY), *CURATED_KEY, lit(False).alias("is_key")
    )
    keys_df = links_df.select(
        *alias_columns(CURATED_KEY, COLUMN_KEY), *CURATED_KEY, lit(True).alias("is_key")
    )
    return fk_df.unionByName(keys_df.distinct())


def code_usage(records_df: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count references to each code of a curated lookup, including unused codes and orphans missing from the lookup."""
    links_df = distinct_links(relationships).filter(
        struct(*FK_KEY) != struct(*CURATED_KEY)
    )
    roles_df = materialize(column_roles(links_df))
    linked_cells_df = cells(
        deduplicate_records(prune_records(records_df, roles_df), "cells")
    )
    counts_df = value_counts(linked_cells_df.filter("cell_value IS NOT NULL"))
    return (
        skew_join(counts_df, roles_df, COLUMN_KEY)
        .groupBy(*CURATED_KEY, col("cell_value").alias("code"))
        .agg(
            expr("sum(IF(is_key, 0, cell_count)) AS uses"),
            expr("count_if(NOT is_key) AS using_columns"),
            when(~bool_or("is_key"), "orphan")
            .when(bool_and("is_key"), "unused")
            .otherwise("used")
            .alias("code_state"),
        )
    )


def current_records(records_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the latest record's `record_id` and `cells` per key column and `code`. `keys_df` must be deduplicated."""
    return (
        lookup_join(records_df.drop("created_at"), keys_df, TABLE_KEY)
        .groupBy(*COLUMN_KEY, cell_of(col("column_name")).alias("code"))
        .agg(
            max_by(
                struct("record_id", "cells"), struct("extracted_at", "record_id")
            ).alias("newest")
        )
        .filter("code IS NOT NULL")
        .select(*COLUMN_KEY, "code", "newest.*")
    )


def lookup_dictionary(records_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per key column, code and non-key attribute of the code's latest record.

    A code with no attributes produces one row with a null attribute name and value.
    """
    attribute_names = expr("array_except(cells.column_name, array(column_name, NULL))")
    return (
        current_records(bloom_filter(records_df, keys_df, TABLE_KEY), keys_df)
        .withColumn("attribute_name", explode_outer(attribute_names))
        .withColumn("attribute_value", cell_of(col("attribute_name")))
        .select(*COLUMN_KEY, "code", "attribute_name", "attribute_value", "record_id")
    )


def decode_values(records_df: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return one row per referencing record, current link and payload column, with the latest lookup record's value."""
    links_df = materialize(
        current_relationships(relationships)
        .select(*RELATIONSHIP_KEY, payload_columns(PAYLOAD_COLUMN).alias("payload"))
        .filter("size(payload) > 0")
    )
    keys_df = links_df.select(*alias_columns(CURATED_KEY, COLUMN_KEY), "payload")
    required_columns_df = keys_df.withColumn(
        "column_name", explode(array_append("payload", col("column_name")))
    )
    lookup_df = current_records(
        prune_records(records_df, required_columns_df),
        keys_df.drop("payload").distinct(),
    ).select(
        *alias_columns(COLUMN_KEY, CURATED_KEY),
        "code",
        col("record_id").alias("lookup_record_id"),
        "cells",
    )
    fk_df = links_df.withColumnsRenamed(dict(zip(FK_KEY, TABLE_KEY)))
    fk_records_df = prune_records(
        deduplicate_records(records_df, "cells"),
        fk_df.withColumnRenamed("column_fk", "column_name"),
    )
    codes_df = (
        lookup_join(fk_records_df, fk_df, TABLE_KEY)
        .select(
            "record_id",
            "column_fk",
            *CURATED_KEY,
            "payload",
            cell_of(col("column_fk")).alias("code"),
        )
        .filter("code IS NOT NULL")
    )
    return (
        skew_join(codes_df, lookup_df, [*CURATED_KEY, "code"], "left")
        .withColumn("payload_column", explode("payload"))
        .withColumn("lookup_value", cell_of(col("payload_column")))
        .select(
            "record_id",
            "column_fk",
            *CURATED_KEY,
            "payload_column",
            "code",
            "lookup_record_id",
            "lookup_value",
        )
    )
