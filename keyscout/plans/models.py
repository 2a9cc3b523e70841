"""Reports based on models trained on the curated relationships."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit

from keyscout.operators import features, learning
from keyscout.operators.overlap import KEY_NAMES
from keyscout.operators.review import with_curation_flags
from keyscout.operators.rows import top_n_per_group
from keyscout.operators.scoring import classified_keys
from keyscout.plans.inventory import declared_primary_keys
from keyscout.schemas import COLUMN_KEY, PK_KEY
from keyscout.session import run_concurrently
from keyscout.sources.inputs import literal_rows, read_input
from keyscout.sources.scratch import (
    materialize,
    collect_aggregates,
    resolve_output_dir,
    spill,
)
from keyscout.sources.tables import new_version, replace_table

log = logging.getLogger(__name__)


def _cross_validate_and_publish(
    examples: DataFrame,
    feature_cols: Sequence[str],
    database_col: str,
    models_path: str,
) -> DataFrame:
    """Score examples using cross-validation grouped by database, and publish the models to `models_path`."""
    with new_version(examples.sparkSession, models_path) as model_dir:
        return learning.held_out_probabilities(
            spill(examples), feature_cols, database_col, model_dir
        )


def learned_lookup_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reg_param: float = 0.005,
) -> DataFrame:
    """Fit score weights, write them to `score_weights`, and predict each key's probability of being curated."""
    keys = classified_keys(read_input(spark, data_dir, "stored_profile"))
    keys = with_curation_flags(keys, read_input(spark, data_dir, "relationships"))
    keys = materialize(keys.select(*PK_KEY, *features.SCORE_COMPONENTS, "curated"))
    weights = learning.fit_weights(
        keys.withColumnRenamed("curated", "label"), features.SCORE_COMPONENTS, reg_param
    )
    weights_df = literal_rows(spark, weights.items(), "term STRING, weight DOUBLE")
    replace_table(weights_df, f"{resolve_output_dir(spark, output_dir)}/score_weights")
    return keys.select(
        *PK_KEY, "curated", learning.logistic(weights).alias("probability")
    )


def lookup_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each key's probability of being curated, using models trained on other databases.

    Uncurated keys with a high probability are new lookup candidates. Saves the models to `lookup_models`, and writes
    their held-out ROC AUC alongside that of the fixed score to `lookup_model_quality`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    examples = features.key_examples(
        classified_keys(read_input(spark, data_dir, "stored_profile")),
        read_input(spark, data_dir, "catalog_columns"),
        read_input(spark, data_dir, "relationships"),
    )
    scored = materialize(
        _cross_validate_and_publish(
            examples, features.KEY_FEATURES, PK_KEY[0], f"{output_dir}/lookup_models"
        )
    )

    score_cols = ["probability", "pk_lookup_score"]
    aucs = run_concurrently(
        spark,
        *(
            partial(learning.area_under_curve, scored, "curated", col)
            for col in score_cols
        ),
    )
    log.info(
        "Area under the ROC curve: %.3f on held-out databases, %.3f for the fixed score.",
        *aucs,
    )
    metrics = literal_rows(
        spark, zip(score_cols, aucs), "score STRING, area_under_roc DOUBLE"
    )
    replace_table(metrics, f"{output_dir}/lookup_model_quality")
    return scored.select(*PK_KEY, "curated", "probability")


def suggest_payload_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each column's probability of being chosen for a payload, and save the models to `payload_models`."""
    examples = features.column_examples(
        read_input(spark, data_dir, "catalog_columns"),
        read_input(spark, data_dir, "relationships"),
    )
    models_path = f"{resolve_output_dir(spark, output_dir)}/payload_models"
    scored = _cross_validate_and_publish(
        examples, features.COLUMN_FEATURES, "database_name", models_path
    )
    return scored.select(*COLUMN_KEY, F.col("label").alias("chosen"), "probability")


def learned_reference_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_containment: Fraction = features.CANDIDATE_SHARE,
) -> DataFrame:
    """Predict the key that each column most likely references, using name, type and value features.

    A key in the same database is a candidate if the names match, or if it contains at least `min_containment` of the
    column's values, regardless of cardinality. A column with no candidates gets a null key and probability 0.
    `agrees_with_curators` is null unless the column has a curated relationship. Saves the models to `matching_models`.
    """
    columns, records, relationships = (
        read_input(spark, data_dir, name)
        for name in ("catalog_columns", "source_records", "relationships")
    )
    columns = features.referring_and_key_columns(
        columns, declared_primary_keys(spark, data_dir), relationships
    )
    examples = features.pair_examples(columns, records, min_containment)
    models_path = f"{resolve_output_dir(spark, output_dir)}/matching_models"
    scored = _cross_validate_and_publish(
        examples, features.PAIR_FEATURES, "database_name", models_path
    )
    # Add a fallback row per column with a null key and probability. It ranks first only if there are no candidates.
    fallbacks = columns.filter("refers").withColumns(
        dict.fromkeys(KEY_NAMES, lit(None).cast("string"))
    )
    candidates = scored.unionByName(
        features.with_link_labels(fallbacks), allowMissingColumns=True
    )
    best_matches = top_n_per_group(
        candidates, COLUMN_KEY, [desc_nulls_last("probability"), *KEY_NAMES], 1
    )
    best_matches = best_matches.select(
        *COLUMN_KEY,
        *KEY_NAMES,
        "probability",
        F.col("label").alias("agrees_with_curators"),
    )
    best_matches = materialize(best_matches.fillna(0.0, ["probability"]))
    metrics = collect_aggregates(
        best_matches,
        agreeing="count_if(agrees_with_curators)",
        curated="count(agrees_with_curators)",
    )
    log.info(
        "Held-out suggestions agree with the curators for %d of %d columns.", *metrics
    )
    return best_matches
