"""Discover unique column combinations and functional dependencies in a wide table.

Checking every column pair on every row would multiply the row count by the square of the column count. A single
counterexample rules out a pair, and almost all pairs have one among a few rows that share a repeated value (a
witness value). Candidate pairs are therefore screened on a sample of such rows, and the remaining pairs are verified
on the full table. Screening is only an optimization: the results are exact. Only per-column and per-pair statistics
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    struct,
    when,
    xxhash64,
)

from keyscout.functions.names import quoted
from keyscout.functions.values import number_sql, text_sql
from keyscout.operators.counting import stack_values, value_at
from keyscout.operators.rows import top_n_per_group
from keyscout.sources.inputs import literal_rows

# Screening samples about ROWS_PER_WITNESS rows for each of a column's MAX_WITNESS_VALUES most frequent values.
MAX_WITNESS_VALUES = 16
ROWS_PER_WITNESS = 24

Pair = tuple[int, int]


def _collect_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[int, Row]:
    """Collect statistics keyed by column index, or return an empty dict if the table has no rows.

    Each entry has `rows`, `nulls`, `values` (distinct count), `most_repeats` (highest value frequency) and
    `witnesses` (hashes and counts of the most frequent repeated values).
    """
    counts_df = (
        stack_values(df, columns)
        .groupBy("slot", "number", "text")
        .agg(count("*").alias("repeats"))
        .withColumn("is_null", expr("number IS NULL AND text IS NULL"))
    )
    totals_df = counts_df.groupBy("slot").agg(
        expr("sum(repeats) AS rows"),
        expr("sum(IF(is_null, repeats, 0)) AS nulls"),
        expr("count_if(NOT is_null) AS `values`"),
        expr("max(IF(is_null, 0, repeats)) AS most_repeats"),
    )
    duplicates_df = counts_df.filter("repeats > 1")
    witness = when(
        ~col("is_null"), struct(xxhash64("slot", "number", "text"), "repeats")
    )
    witnesses_df = (
        top_n_per_group(
            duplicates_df,
            ["slot"],
            ["is_null", desc("repeats"), "number", "text"],
            MAX_WITNESS_VALUES,
        )
        .groupBy("slot")
        .agg(collect_list(witness).alias("witnesses"))
    )
    return {
        row.slot: row for row in totals_df.join(witnesses_df, "slot", "left").collect()
    }


def _sample_witness_rows(df: DataFrame, witnesses: dict[int, list[Row]]) -> DataFrame:
    """Sample a few rows for each witness value, adding the index of the value's column as `a`."""
    witness_entries = (
        (a, *witness)
        for a, column_witnesses in witnesses.items()
        for witness in column_witnesses
    )
    witnesses_df = literal_rows(
        df.sparkSession, witness_entries, "a INT, value_hash BIGINT, repeats BIGINT"
    )
    value_exprs = [number_sql(field) or text_sql(field) for field in df.schema]
    hash_exprs = ", ".join(f"xxhash64({a}, {value_exprs[a]})" for a in witnesses)
    return (
        df.withColumn("row_hash", expr(f"xxhash64({', '.join(value_exprs)})"))
        .withColumn("value_hash", expr(f"explode(array({hash_exprs}))"))
        .join(broadcast(witnesses_df), "value_hash")
        .filter(f"pmod(row_hash, repeats) < {ROWS_PER_WITNESS}")
    )


def _pair_counts(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[Pair],
    screen_with: dict[int, Row] | None = None,
) -> DataFrame:
    """Count `rows` per column index pair (`a`, `b`) and value combination, excluding null values on the `a` side."""
    paired_slots: dict[int, list[int]] = {}
    for a, b in pairs:
        paired_slots.setdefault(a, []).append(b)
    pair_cases = " ".join(
        f"WHEN {a} THEN array({', '.join(map(str, slots))})"
        for a, slots in paired_slots.items()
    )

    aliases = [f"_{index}" for index in range(len(columns))]
    aliased_df = df.select(*map(quoted, columns)).toDF(*aliases)
    if screen_with is None:
        exploded_df = aliased_df.withColumn(
            "a", expr(f"explode(array({', '.join(map(str, paired_slots))}))")
        )
    else:
        exploded_df = _sample_witness_rows(
            aliased_df, {a: screen_with[a].witnesses for a in paired_slots}
        )
    exploded_df = exploded_df.select(
        "*", *value_at(aliased_df, aliases, "a", "a_")
    ).dropna("all", subset=["a_number", "a_text"])
    paired_df = exploded_df.withColumn("b", expr(f"explode(CASE a {pair_cases} END)"))
    values_df = paired_df.select(
        "a", "b", "a_number", "a_text", *value_at(aliased_df, aliases, "b", "b_")
    )
    return values_df.groupBy(*values_df.columns).agg(count("*").alias("rows"))


def _find_unique_pairs(
    df: DataFrame,
    columns: Sequence[str],
    pairs: list[Pair],
    screen_with: dict[int, Row] | None = None,
) -> list[Pair]:
    """Return the column pairs that have no duplicate value combinations."""
    if not pairs:
        return []
    non_unique_df = (
        _pair_counts(df, columns, pairs, screen_with)
        .filter("rows > 1")
        .select("a", "b")
        .distinct()
    )
    return sorted(set(pairs) - set(map(tuple, non_unique_df.collect())))


def find_unique_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the minimal unique keys made up of one or two columns that contain no nulls."""
    stats = _collect_column_stats(df, columns) if columns else {}
    non_null_slots = sorted(
        (slot for slot in stats if stats[slot].nulls == 0),
        key=lambda slot: -stats[slot]["values"],
    )
    single_keys = [(slot,) for slot in non_null_slots if stats[slot].most_repeats == 1]
    # A pair can only be unique if each column's highest value frequency is at most the other's distinct count.
    pairs = [
        (a, b)
        for a, b in combinations(
            (slot for slot in non_null_slots if stats[slot].most_repeats > 1), 2
        )
        if stats[a].most_repeats <= stats[b]["values"]
        and stats[b].most_repeats <= stats[a]["values"]
    ]
    pairs = _find_unique_pairs(
        df, columns, _find_unique_pairs(df, columns, pairs, screen_with=stats)
    )
    key_rows = (
        (",".join(sorted(columns[slot] for slot in key)), len(key), stats[key[0]].rows)
        for key in single_keys + pairs
    )
    return literal_rows(
        df.sparkSession,
        key_rows,
        "key_columns STRING, key_width INT, total_rows BIGINT",
    )


def _collect_pair_cardinalities(
    df: DataFrame,
    columns: Sequence[str],
    pairs: list[Pair],
    side: str,
    screen_with: dict[int, Row] | None = None,
) -> list[Row]:
    """Collect (`a`, `b`, distinct combination count, distinct count of `side` including null) for each pair."""
    if not pairs:
        return []
    counts_df = _pair_counts(df, columns, pairs, screen_with)
    per_value_df = counts_df.groupBy("a", "b", f"{side}_number", f"{side}_text").count()
    return per_value_df.groupBy("a", "b").agg(F.sum("count"), count("*")).collect()


def find_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find pairs where a non-unique column determines a non-constant column, indicating a denormalized lookup.

    Rows with a null determinant are ignored. A null in the dependent column is treated as a regular value.
    """
    stats = _collect_column_stats(df, columns) if columns else {}
    pairs = [
        (a, b)
        for a, b in permutations(sorted(stats), 2)
        if stats[a].most_repeats > 1 and stats[b]["values"] + (stats[b].nulls > 0) > 1
    ]
    # `a` determines `b` if and only if there are no more distinct (a, b) combinations than distinct values of `a`.
    sample_cardinalities = _collect_pair_cardinalities(
        df, columns, pairs, "a", screen_with=stats
    )
    rejected = {
        (a, b)
        for a, b, pair_distinct, a_distinct in sample_cardinalities
        if pair_distinct > a_distinct
    }
    dependencies = (
        (columns[a], columns[b], pair_distinct, b_distinct)
        for a, b, pair_distinct, b_distinct in _collect_pair_cardinalities(
            df, columns, sorted(set(pairs) - rejected), "b"
        )
        if pair_distinct == stats[a]["values"] and b_distinct > 1
    )
    schema = "determinant STRING, dependent STRING, determinant_values BIGINT, dependent_values BIGINT"
    return literal_rows(df.sparkSession, dependencies, schema)
