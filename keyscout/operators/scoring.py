"""Score each primary key by how closely its table resembles a lookup table, and classify the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    log10,
    struct,
    try_divide,
    when,
)

from keyscout.config import ScoringRules
from keyscout.functions.names import alias_columns
from keyscout.functions.scoring import (
    lookup_class,
    lookup_flag,
    name_score,
    size_class,
    size_score,
)
from keyscout.operators.joins import skew_join
from keyscout.operators.matching import MATCH_KEY, MatchRule, key_rows, match_keys
from keyscout.operators.merging import add_missing_columns
from keyscout.operators.overlap import aggregate_verified_references
from keyscout.schemas import COLUMN_KEY, MEASURES, PK_KEY, SCORE_COLUMNS, SCORES_SCHEMA

KEY_MEASURES = ["is_pk_pk", "total_rows_pk", "distinct_values_pk"]


def pk_metrics(matches: DataFrame) -> DataFrame:
    """Aggregate matches per primary key into its size, referencing column count and mean distinct-count ratio.

    The ratio compares distinct counts, not the values themselves, and may exceed 1. `match_rows` is the key's
    row count in the match table.
    """
    return (
        matches.filter("database_name_pk IS NOT NULL")
        .groupBy(*PK_KEY)
        .agg(
            *(F.max(name).alias(name) for name in KEY_MEASURES),
            count_distinct(*COLUMN_KEY).alias("pk_num_fk_columns"),
            avg(try_divide("distinct_values", "distinct_values_pk")).alias(
                "pk_avg_fk_ratio"
            ),
            count("*").alias("match_rows"),
        )
    )


def profile_metrics(
    profile: DataFrame, match_rule: MatchRule = MatchRule()
) -> DataFrame:
    """Compute the same rows as `pk_metrics(match_keys(profile))` without generating column-key pairs.

    Keys with the same name share the same referencing columns, so these are pre-aggregated once per name. The cost is
    linear in the profile size even if thousands of tables name their key `Id`.
    """
    stats_by_name = (
        match_rule.keyed(profile)
        .groupBy(*MATCH_KEY)
        .agg(
            count_distinct(*COLUMN_KEY).alias("columns"),
            avg("distinct_values").alias("mean_values"),
            count("*").alias("rows"),
        )
    )
    return (
        skew_join(match_rule.keyed(key_rows(profile), "_pk"), stats_by_name, MATCH_KEY)
        .groupBy(*PK_KEY)
        .agg(
            *(F.max(name).alias(name) for name in KEY_MEASURES),
            F.max("columns").alias("pk_num_fk_columns"),
            avg(try_divide("mean_values", "distinct_values_pk")).alias(
                "pk_avg_fk_ratio"
            ),
            F.sum("rows").alias("match_rows"),
        )
    )


def score_components(
    metrics: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add the size class and the four score components, each in [0, 1]. `s_refs` saturates at nine referencing columns."""
    row_count = col("total_rows_pk")
    return metrics.withColumns(
        {
            "pk_size_class": size_class(row_count, rules),
            "pk_name_score": name_score(
                col("table_name_pk"), col("column_name_pk"), rules
            ),
            "s_size": size_score(row_count, rules),
            "s_refs": least(lit(1.0), log10(col("pk_num_fk_columns") + 1)),
            "s_ratio": least(lit(1.0), coalesce("pk_avg_fk_ratio", lit(0.0))),
        }
    )


def lookup_score(
    components: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add `pk_lookup_score`, the weighted sum of the score components.

    Do not reorder the terms: scores can fall exactly on a threshold, where floating-point rounding matters.
    """
    score = (
        rules.size_weight * col("s_size")
        + rules.references_weight * col("s_refs")
        + rules.name_weight * col("pk_name_score")
        + rules.ratio_weight * col("s_ratio")
    )
    return components.withColumn("pk_lookup_score", score)


def attach_scores(matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Update the five score columns on each scored key's rows, adding the columns if missing. Other rows are unchanged."""
    with_score_columns = add_missing_columns(matches, SCORES_SCHEMA)
    key_scores = scores.select(*PK_KEY, struct(*SCORE_COLUMNS).alias("_scores"))
    new_scores = col("_scores")
    updates = {
        name: when(new_scores.isNotNull(), new_scores[name]).otherwise(col(name))
        for name in SCORE_COLUMNS
    }
    # Unmatched rows all have a null join key, so they bypass the join to avoid skew.
    matched = skew_join(
        with_score_columns.filter("database_name_pk IS NOT NULL"),
        key_scores,
        PK_KEY,
        "left",
    )
    return (
        matched.withColumns(updates)
        .select(*with_score_columns.columns)
        .union(with_score_columns.filter("database_name_pk IS NULL"))
    )


def score_lookups(
    matches: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Score an existing match table. This operation is idempotent."""
    return attach_scores(
        matches, lookup_score(score_components(pk_metrics(matches), rules), rules)
    )


def classify(scored: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Set `is_lookup_flag` and `lookup_class` on every row, adding the columns if missing."""
    return scored.withColumns(
        {"is_lookup_flag": lookup_flag(rules), "lookup_class": lookup_class(rules)}
    )


def classified_keys(
    profile: DataFrame,
    rules: ScoringRules = ScoringRules(),
    match_rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Return one row per primary key in a profile, with its metrics, score components, score, flag and class."""
    return classify(
        lookup_score(
            score_components(profile_metrics(profile, match_rule), rules), rules
        ),
        rules,
    )


def verified_keys(
    profile: DataFrame,
    value_blocks: DataFrame,
    min_containment: float = 0.5,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Return each primary key's name-based score and its score excluding matches that fail a value containment check.

    `value_blocks` holds the columns' materialized value sets. A match fails if the key has values but contains less than
    `min_containment` of the referencing column's values. If either side has no values, the name match is kept.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    metrics = aggregate_verified_references(
        profile, value_blocks, min_containment
    ).select(
        *alias_columns([*COLUMN_KEY, *MEASURES], [*PK_KEY, *KEY_MEASURES]),
        col("columns").alias("pk_num_fk_columns"),
        try_divide("mean_values", "distinct_values").alias("pk_avg_fk_ratio"),
    )
    result_columns = ["pk_num_fk_columns", "pk_lookup_score", "lookup_class"]
    verified = classify(
        lookup_score(score_components(metrics, rules), rules), rules
    ).select(
        *PK_KEY,
        *alias_columns(
            result_columns, ["verified_fk_columns", "verified_score", "verified_class"]
        ),
    )
    return (
        classified_keys(profile, rules)
        .select(*PK_KEY, *result_columns)
        .join(verified, PK_KEY)
    )


def scored_matches(
    profile: DataFrame,
    rules: ScoringRules = ScoringRules(),
    match_rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Build scored matches from a profile. Keys are scored before the join to avoid shuffling the matched pairs."""
    return match_keys(
        profile,
        match_rule,
        attach_scores(key_rows(profile), classified_keys(profile, rules, match_rule)),
    )


def classified_matches(
    profile: DataFrame,
    rules: ScoringRules = ScoringRules(),
    match_rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Match, score and classify a stored or materialized profile."""
    return classify(scored_matches(profile, rules, match_rule), rules)
