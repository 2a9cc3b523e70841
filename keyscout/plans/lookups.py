"""Match, score, classify and audit the keys of a stored profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.config import ScoringRules
from keyscout.functions.names import normalized_name
from keyscout.operators import audit, matching, review, scoring
from keyscout.operators.matching import MatchRule
from keyscout.operators.merging import add_missing_columns
from keyscout.schemas import CLASSES_SCHEMA, COLUMN_KEY, PK_KEY
from keyscout.sources.inputs import literal_rows, read_input
from keyscout.sources.scratch import materialize, resolve_output_dir
from keyscout.sources.tables import replace_table

PK_SCORE_COLUMNS = [
    *PK_KEY,
    "total_rows_pk",
    "distinct_values_pk",
    "pk_num_fk_columns",
    "pk_avg_fk_ratio",
    "pk_size_class",
    "pk_name_score",
    "s_size",
    "s_refs",
    "s_ratio",
    "pk_lookup_score",
]


def _read_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_profile")


def _load_classified_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classified_keys(_read_profile(spark, data_dir))


def _load_audit_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return lookup_candidates(spark, data_dir), read_input(
        spark, data_dir, "relationships"
    )


def match_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each profiled column to same-named primary keys in its schema and write the `key_matches` table."""
    matches = matching.match_keys(_read_profile(spark, data_dir))
    return replace_table(
        matches, f"{resolve_output_dir(spark, output_dir)}/key_matches"
    )


def match_keys_database_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each profiled column to same-named primary keys anywhere in its database."""
    return matching.match_keys(_read_profile(spark, data_dir), MatchRule("database"))


def match_keys_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each profiled column to primary keys in its database by normalized name, ignoring naming style."""
    columns = materialize(matching.distinct_columns(_read_profile(spark, data_dir)))
    return matching.match_keys(columns, MatchRule("database", normalized_name)).select(
        *COLUMN_KEY, *PK_KEY[1:]
    )


def match_role_prefixed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched non-key columns, resolving role-prefixed names such as `OriginDepotId` to their primary key."""
    return matching.match_role_prefixed_keys(_read_profile(spark, data_dir))


def ambiguous_key_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key names shared by multiple tables in a schema, with the most likely owning table."""
    return matching.ambiguous_key_names(_read_profile(spark, data_dir))


def pk_scores(
    spark: SparkSession, data_dir: str, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Return each primary key's metrics, score components and lookup score."""
    return scoring.classified_keys(_read_profile(spark, data_dir), rules).select(
        *PK_SCORE_COLUMNS
    )


def score_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Write the matches to the `lookups` table, then rewrite it with each key's score columns added."""
    table_path = f"{resolve_output_dir(spark, output_dir)}/lookups"
    matches = replace_table(
        matching.match_keys(_read_profile(spark, data_dir)), table_path
    )
    return replace_table(scoring.score_lookups(matches, rules), table_path)


def classify_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Write the scored matches to the `lookups` table, then rewrite it with the lookup flag and class columns added."""
    table_path = f"{resolve_output_dir(spark, output_dir)}/lookups"
    scored = replace_table(
        scoring.scored_matches(_read_profile(spark, data_dir), rules), table_path
    )
    return replace_table(
        scoring.classify(add_missing_columns(scored, CLASSES_SCHEMA), rules), table_path
    )


def lookup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CANDIDATE keys to audit, each with its match row count."""
    return audit.select_candidates(
        _load_classified_keys(spark, data_dir), weight="match_rows"
    )


def missing_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates with no curated entry or a null payload, one row per referencing column and entry."""
    return audit.missing_mappings(*_load_audit_inputs(spark, data_dir))


def missing_mappings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct candidates with no curated entry or a null or empty payload, sorted by name."""
    return audit.missing_mappings_strict(*_load_audit_inputs(spark, data_dir))


def missing_mapping_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unmapped candidates to `unmapped_candidates`, then log and return the monitoring alert, if any."""
    unmapped = audit.loose_gaps(*_load_audit_inputs(spark, data_dir))
    alert = audit.log_alert(
        unmapped, f"{resolve_output_dir(spark, output_dir)}/unmapped_candidates"
    )
    return literal_rows(spark, [alert] if alert.entries else [], audit.ALERT)


def missing_mapping_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the strict audit as the text report `mapping_report`, and return its numbered lines."""
    unmapped = materialize(audit.strict_gaps(*_load_audit_inputs(spark, data_dir)))
    return audit.write_report(
        unmapped, f"{resolve_output_dir(spark, output_dir)}/mapping_report"
    )


def lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lookup table with its highest-scoring key and whether the table has a mapping."""
    return review.lookup_tables(
        _load_classified_keys(spark, data_dir),
        read_input(spark, data_dir, "relationships"),
    )


def top_lookups(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the `count` highest-scoring lookup keys in each database."""
    return review.top_lookups(_load_classified_keys(spark, data_dir), count)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the curated entries at each score threshold."""
    return review.threshold_sweep(
        _load_classified_keys(spark, data_dir),
        read_input(spark, data_dir, "relationships"),
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many discovered lookup keys have a usable mapping per schema, per database and overall."""
    return review.mapping_coverage(
        _load_classified_keys(spark, data_dir),
        read_input(spark, data_dir, "relationships"),
    )
