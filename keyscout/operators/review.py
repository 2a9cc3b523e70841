"""Summary reports on classified keys, used to prioritize curation and tune score thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    struct,
    try_divide,
    when,
)

from keyscout.functions.names import alias_columns
from keyscout.functions.parsing import is_non_empty
from keyscout.functions.scoring import LOOKUP_CLASSES, is_eligible, rounded_score
from keyscout.operators.rows import top_n_per_group
from keyscout.schemas import CURATED_KEY, PAYLOAD_COLUMN, PK_KEY, SCHEMA_KEY, TABLE_KEY
from keyscout.sources.inputs import literal_rows


def lookup_keys(keys: DataFrame) -> DataFrame:
    """Return the keys classified as STRONG or CANDIDATE."""
    return keys.filter(col("lookup_class").isin(*LOOKUP_CLASSES))


def with_curation_flags(keys: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add the flags `curated` (the key has a relationship entry) and `mapped` (an entry has a non-empty payload)."""
    curated_keys = relationships.groupBy(*alias_columns(CURATED_KEY, PK_KEY)).agg(
        bool_or(is_non_empty(PAYLOAD_COLUMN)).alias("mapped")
    )
    return (
        keys.join(curated_keys, PK_KEY, "left")
        .withColumn("curated", isnotnull("mapped"))
        .fillna(False, ["mapped"])
    )


def top_lookups(keys: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` highest-scoring lookup keys in each database."""
    database_column, *tiebreak_columns = PK_KEY
    ranked = top_n_per_group(
        lookup_keys(keys),
        [database_column],
        [rounded_score().desc(), *tiebreak_columns],
        count,
    )
    return ranked.select(
        *PK_KEY, "place", "pk_num_fk_columns", "pk_lookup_score", "lookup_class"
    )


def lookup_tables(keys: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return one row per lookup table with its highest-scoring key and whether any of its lookup keys is mapped."""
    best_key = F.min(
        struct(
            -rounded_score(),
            "column_name_pk",
            "pk_lookup_score",
            "lookup_class",
            "total_rows_pk",
        )
    )
    tables = (
        with_curation_flags(lookup_keys(keys), relationships)
        .groupBy(*alias_columns(PK_KEY[:3], TABLE_KEY))
        .agg(best_key.alias("best"), bool_or("mapped").alias("mapped"))
    )
    return tables.selectExpr(
        *TABLE_KEY,
        "best.column_name_pk AS key_column",
        "best.total_rows_pk AS total_rows",
        "best.pk_lookup_score",
        "best.lookup_class",
        "mapped",
    )


def threshold_sweep(
    keys: DataFrame,
    relationships: DataFrame,
    cutoff_percents: Sequence[int] = range(5, 101, 5),
) -> DataFrame:
    """Compute the lookup flag's precision and recall against the curated keys at each threshold, in one aggregation."""
    scored = with_curation_flags(keys, relationships).select(
        "curated", when(is_eligible(), rounded_score()).alias("score")
    )
    cutoffs_sql = ", ".join(
        f"struct({percent} AS cutoff_percent, count_if(score >= {percent / 100}D) AS flagged_keys, "
        f"count_if(curated AND score >= {percent / 100}D) AS curated_flagged)"
        for percent in cutoff_percents
    )
    totals = scored.agg(
        expr(f"array({cutoffs_sql}) AS cutoffs"),
        count_if("curated").alias("curated_keys"),
    )
    return totals.select(inline("cutoffs"), "curated_keys").select(
        "cutoff_percent",
        "flagged_keys",
        "curated_flagged",
        try_divide("curated_flagged", "flagged_keys").alias("flag_precision"),
        try_divide("curated_flagged", "curated_keys").alias("flag_recall"),
    )


def mapping_coverage(keys: DataFrame, relationships: DataFrame) -> DataFrame:
    """Compute the fraction of lookup keys with a usable mapping per schema, per database and overall."""
    lookups = with_curation_flags(lookup_keys(keys), relationships).select(
        *alias_columns(PK_KEY[:2], SCHEMA_KEY), "lookup_class", "mapped"
    )
    # A rollup on empty input has no grand total row. This placeholder guarantees one without affecting the counts.
    placeholder = literal_rows(keys.sparkSession, [(False,)], "mapped BOOLEAN")
    totals = (
        lookups.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*SCHEMA_KEY)
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'schema' WHEN 1 THEN 'database' ELSE 'all' END AS grain"
            ),
            expr("count_if(lookup_class = 'STRONG') AS strong_keys"),
            expr("count_if(lookup_class = 'CANDIDATE') AS candidate_keys"),
            count_if("mapped").alias("mapped_keys"),
        )
    )
    return totals.filter("grain = 'all' OR database_name IS NOT NULL").selectExpr(
        "grain",
        *SCHEMA_KEY,
        "strong_keys",
        "candidate_keys",
        "mapped_keys",
        "try_divide(mapped_keys, strong_keys + candidate_keys) AS coverage",
    )


def class_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys that were added, were removed, or changed class or flag between two classifications."""
    result_columns = ["lookup_class", "is_lookup_flag", "pk_lookup_score"]
    old = before.select(
        *PK_KEY, *alias_columns(result_columns, ["old_class", "old_flag", "old_score"])
    )
    new = after.select(
        *PK_KEY, *alias_columns(result_columns, ["new_class", "new_flag", "new_score"])
    )
    return old.join(new, PK_KEY, "full").filter(
        "NOT (old_class <=> new_class AND old_flag <=> new_flag)"
    )
