"""Lookup score components and the classifications derived from the score."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from keyscout.config import ScoringRules
from keyscout.functions.names import ends_with_any

LOOKUP_CLASSES = ("STRONG", "CANDIDATE")


def size_class(row_count: Column, rules: ScoringRules = ScoringRules()) -> Column:
    """Classify a row count as SMALL, MEDIUM or LARGE, or UNKNOWN if it is null."""
    return (
        when(row_count.isNull(), "UNKNOWN")
        .when(row_count < rules.small_below, "SMALL")
        .when(row_count < rules.medium_below, "MEDIUM")
        .otherwise("LARGE")
    )


def size_score(row_count: Column, rules: ScoringRules = ScoringRules()) -> Column:
    """Score a row count from 0 to 1, favoring small tables as lookups. A null count scores 0."""
    return (
        when(row_count < rules.full_credit_below, 1.0)
        .when(row_count < rules.part_credit_below, rules.part_credit)
        .otherwise(0.0)
    )


def name_score(
    table: Column, column: Column, rules: ScoringRules = ScoringRules()
) -> Column:
    """Return 1 if the table or key column name has a lookup suffix, otherwise 0."""
    has_lookup_suffix = ends_with_any(table, rules.table_suffixes) | ends_with_any(
        column, rules.column_suffixes
    )
    return when(has_lookup_suffix, 1).otherwise(0).cast("bigint")


def is_eligible() -> Column:
    """Check whether a scored row's key is eligible as a lookup: matched, referenced, and SMALL or MEDIUM in size."""
    return (
        (col("is_pk_pk") == 1)
        & (col("pk_num_fk_columns") >= 1)
        & col("pk_size_class").isin("SMALL", "MEDIUM")
    )


def lookup_flag(rules: ScoringRules = ScoringRules()) -> Column:
    """Check whether a scored row's key qualifies as a lookup. The result is never null."""
    return coalesce(
        is_eligible() & (col("pk_lookup_score") >= rules.flag_cutoff), lit(False)
    )


def lookup_class(rules: ScoringRules = ScoringRules()) -> Column:
    """Classify a scored row as STRONG, CANDIDATE or OTHER. Scores are compared at full precision."""
    score = when(is_eligible(), col("pk_lookup_score"))
    return (
        when(score >= rules.strong_cutoff, "STRONG")
        .when(score >= rules.candidate_cutoff, "CANDIDATE")
        .otherwise("OTHER")
    )


def rounded_score() -> Column:
    """Round the lookup score to nine decimals so that floating-point summation order cannot break ties."""
    return F.round("pk_lookup_score", 9)
