"""Profiling of landed tables: value statistics, primary keys, duplicate tables and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    first,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from keyscout.config import KEY_SUFFIXES
from keyscout.functions.values import value_count
from keyscout.operators.joins import lookup_join, bloom_filter, skew_join
from keyscout.operators.profiling import count_exactly
from keyscout.operators.records import (
    cell_of,
    cells,
    prune_records,
    key_like_cells,
    deduplicate_records,
    value_counts,
    value_sets,
)
from keyscout.operators.rows import top_n_per_group
from keyscout.schemas import COLUMN_KEY, TABLE_KEY
from keyscout.sources.scratch import materialize

HAS_CELLS = "size(cells) > 0"

# Applied after a left join to the keys. An anti join would be pushed below the `distinct` and shuffle a row per record.
NO_KEY = "column_name IS NULL"

# Number of chunks of each record's SHA-256 digest, 15 hex digits each, used to fingerprint a table's content.
DIGEST_PIECES = 4


def column_value_stats(records: DataFrame) -> DataFrame:
    """Compute each landed column's cell, null, distinct and integer counts, value range and maximum length."""
    # Numbers of equal length sort the same numerically and as strings, so each block only needs its min and max.
    blocks = value_sets(
        cells(deduplicate_records(records, "cells")).withColumn(
            "length", length("cell_value")
        ),
        [*COLUMN_KEY, "length"],
        F.count("*").alias("cell_count"),
        F.min("number").cast("string").alias("least"),
        F.max("number").cast("string").alias("greatest"),
    )
    return blocks.groupBy(*COLUMN_KEY).agg(
        F.sum("cell_count").alias("cell_count"),
        expr("sum(IF(text IS NULL, cell_count, 0)) AS null_cells"),
        value_count().alias("distinct_values"),
        F.min(coalesce("least", "text")).alias("min_value"),
        F.max(coalesce("greatest", "text")).alias("max_value"),
        F.max("length").alias("max_length"),
        expr(
            r"sum(IF(least IS NOT NULL OR text RLIKE r'^-?[0-9]++\z', cell_count, 0)) AS integer_cells"
        ),
    )


def top_key_values(
    records: DataFrame, count: int = 5, suffixes: Sequence[str] = KEY_SUFFIXES
) -> DataFrame:
    """Return the most frequent values of each key-like column, with their share of its non-null cells.

    Qualified column names are much longer than the values, so a hash of the name is used as the shuffle key. On a
    hash collision (about three in a million for ten million columns), the job fails rather than mixing columns.
    """
    rows = deduplicate_records(records, key_like_cells(suffixes)).withColumn(
        "table", to_json(array(*TABLE_KEY))
    )
    non_null = (
        cells(rows, "table").dropna().withColumn("column_hash", xxhash64(*COLUMN_KEY))
    )
    # Emit two rows per cell, one for its value and one for the column total. Only total rows set `table`, and they
    # store the column name in `cell_value`.
    stacked = non_null.selectExpr(
        "column_hash",
        "stack(2, NULL, cell_value, table, column_name) AS (table, cell_value)",
    )
    is_total = isnotnull("table")
    sort_order = [is_total.desc(), desc("cell_count"), "cell_value"]
    ranked = top_n_per_group(
        value_counts(stacked, ["column_hash", "table"]),
        ["column_hash"],
        sort_order,
        count + 1,
    )

    rank_window = Window.partitionBy("column_hash").orderBy("place")
    is_value = when(
        is_total & (col("place") > 1), raise_error("two columns share a hash")
    ).otherwise(~is_total)
    return (
        ranked.withColumn(
            "total",
            first(struct("table", "cell_value", "cell_count")).over(rank_window),
        )
        .filter(is_value)
        .withColumn("names", from_json("total.table", "ARRAY<STRING>"))
        .selectExpr(
            *(f"names[{index}] AS {name}" for index, name in enumerate(TABLE_KEY)),
            "total.cell_value AS column_name",
            "place - 1 AS place",
            "cell_value",
            "cell_count",
            "cell_count / total.cell_count AS value_share",
        )
    )


def primary_key_violations(records: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Count records with null or duplicate keys in each landed table that declares a primary key."""
    # Source databases limit a key to a few dozen columns, so the collected lists stay small.
    key_columns = primary_keys.groupBy(*TABLE_KEY).agg(
        sort_array(collect_list("column_name")).alias("members")
    )
    key_values = (
        lookup_join(
            prune_records(deduplicate_records(records, "cells"), primary_keys),
            key_columns,
            TABLE_KEY,
        )
        .select(
            *TABLE_KEY,
            size("members").alias("key_width"),
            transform("members", cell_of).alias("key"),
        )
        .withColumn("key", when(~exists("key", isnull), col("key")))
        .selectExpr(
            *TABLE_KEY,
            "key_width",
            "key[0] AS cell_value",
            "slice(key, 2, key_width) AS others",
        )
    )
    # Keys that differ only in their first column share blocks. All keys containing a null go into one empty block.
    return (
        value_sets(
            key_values,
            [*TABLE_KEY, "key_width", "others"],
            F.count("*").alias("records"),
        )
        .groupBy(*TABLE_KEY, "key_width")
        .agg(
            F.sum("records").alias("records"),
            expr("sum(IF(members = 0, records, 0)) AS null_keys"),
            value_count().alias("distinct_keys"),
        )
        .selectExpr("*", "records - null_keys - distinct_keys AS surplus_records")
        .selectExpr("*", "null_keys = 0 AND surplus_records = 0 AS key_holds")
    )


def infer_primary_keys(
    records: DataFrame, primary_keys: DataFrame, suffixes: Sequence[str] = KEY_SUFFIXES
) -> DataFrame:
    """Find unique, non-null key-like columns in landed tables with no declared primary key."""
    keyless_tables = materialize(
        records.select(*TABLE_KEY)
        .distinct()
        .join(primary_keys, TABLE_KEY, "left")
        .filter(NO_KEY)
    )
    # The null column name emits one extra row per record, so that records are counted in the same pass.
    column_names = explode(array_union("cells.column_name", array(lit(None))))
    value = when(isnull("column_name"), col("record_id").cast("string")).otherwise(
        cell_of(col("column_name"))
    )
    counts = materialize(
        count_exactly(
            bloom_filter(records.filter(HAS_CELLS), keyless_tables, TABLE_KEY)
            .select("record_id", *TABLE_KEY, key_like_cells(suffixes))
            .withColumn("column_name", column_names)
            .withColumn("cell_value", value)
        )
    ).withColumnRenamed("distinct_values", "records")
    tables = counts.filter("column_name IS NULL AND records >= 2").join(
        keyless_tables, TABLE_KEY, "left_semi"
    )
    unique_columns = skew_join(
        counts.filter("column_name IS NOT NULL"),
        tables,
        [*TABLE_KEY, "records"],
        "left_semi",
    )
    return unique_columns.select(*COLUMN_KEY, "records")


def _group_matching_tables(tables: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return tables that match another on `group_cols`, with the group's size (`copies`) and `first` table."""
    groups = tables.groupBy(*group_cols).agg(
        F.count("*").alias("copies"), F.min(struct(*TABLE_KEY)).alias("first")
    )
    return skew_join(tables, groups.filter("copies > 1"), group_cols)


def find_duplicate_tables(records: DataFrame) -> DataFrame:
    """Find tables whose distinct record contents are identical to another table's.

    A first pass, which shuffles one row per table and task, prunes tables with a unique (min, max) cell hash.
    The remaining candidates are compared by a 240-bit fingerprint, so no table is ever collected in one place.
    """
    cell_hash = xxhash64("column_name", "cell_value")
    hash_ranges = (
        cells(records)
        .filter("cell_value IS NOT NULL")
        .groupBy(*TABLE_KEY)
        .agg(F.min(cell_hash).alias("least"), F.max(cell_hash).alias("greatest"))
    )
    candidates = bloom_filter(
        records,
        _group_matching_tables(materialize(hash_ranges), ["least", "greatest"]),
        TABLE_KEY,
    )

    non_null_cells = F.filter(
        "cells",
        lambda cell: cell["column_name"].isNotNull() & cell["cell_value"].isNotNull(),
    )
    digest = sha2(
        nullif(to_json(sort_array(array_distinct(non_null_cells))), lit("[]")), 256
    )
    digest_chunks = {
        f"piece_{index}": expr(
            f"bit_xor(CAST(conv(substring(digest, {15 * index + 1}, 15), 16, 10) AS BIGINT))"
        )
        for index in range(DIGEST_PIECES)
    }
    fingerprints = (
        candidates.select(*TABLE_KEY, digest.alias("digest"))
        .distinct()
        .groupBy(*TABLE_KEY)
        .agg(*(chunk.alias(name) for name, chunk in digest_chunks.items()))
    )
    return _group_matching_tables(
        materialize(fingerprints), list(digest_chunks)
    ).selectExpr(
        *TABLE_KEY,
        "copies",
        "first.database_name AS first_database",
        "first.schema_name AS first_schema",
        "first.table_name AS first_table",
    )


def detect_schema_drift(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Find columns of landed tables that are missing from the catalog, from all records, or from some records."""
    column_names = col("cells.column_name").alias("names")
    # A table has few distinct column lists, so aggregate by list before exploding.
    schema_counts = materialize(
        deduplicate_records(records, column_names, "extracted_at")
        .filter("size(names) > 0")
        .groupBy(*TABLE_KEY, "names")
        .agg(
            F.count("*").alias("records"),
            F.min("extracted_at").alias("since"),
            F.max("extracted_at").alias("until"),
        )
    )
    tables = schema_counts.groupBy(*TABLE_KEY).agg(
        F.sum("records").alias("table_records")
    )
    observed = (
        schema_counts.withColumn("column_name", explode(array_distinct("names")))
        .filter("column_name IS NOT NULL")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("records").alias("carrying"),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
        )
    )
    expected = columns.select(*COLUMN_KEY, lit(True).alias("is_listed"))
    drift_type = (
        when(isnull("is_listed"), "not_in_catalog")
        .when(isnull("carrying"), "never_landed")
        .when(col("carrying") < col("table_records"), "partly_landed")
    )
    compared = skew_join(
        observed.join(expected, COLUMN_KEY, "full"), tables, TABLE_KEY
    ).withColumn("drift", drift_type)
    return compared.filter("drift IS NOT NULL").selectExpr(
        *COLUMN_KEY,
        "drift",
        "table_records",
        "coalesce(carrying, 0) AS carrying_records",
        "first_seen",
        "last_seen",
    )
