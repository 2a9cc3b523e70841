"""Logistic regression models trained on curated labels and evaluated on held-out databases."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, exp, lit

from keyscout.operators.joins import lookup_join
from keyscout.operators.rows import union_all, with_offsets
from keyscout.session import run_concurrently
from keyscout.sources.scratch import materialize, collect_aggregates

NUM_FOLDS = 3
NUM_HASHED_FEATURES = 2**12
DEFAULT_PROBABILITY = 0.5


def _aggregate_weighted_examples(
    examples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Aggregate duplicate labelled examples into weighted rows, since the optimiser scans them many times."""
    labelled = examples.filter("label IS NOT NULL")
    return labelled.groupBy(*columns, col("label").cast("double")).agg(
        count("*").cast("double").alias("weight")
    )


def fit_weights(
    examples: DataFrame, features: Sequence[str], l2_penalty: float
) -> dict[str, float]:
    """Fit the `intercept` and feature weights that minimise mean log loss plus `l2_penalty` times the squared weights.

    `examples` must have a boolean `label`. If there is only one class, the intercept is infinite and the weights are 0.
    """
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        _aggregate_weighted_examples(examples, features)
    )
    training = materialize(vectors)
    label_range = collect_aggregates(
        training, least="min(label)", greatest="max(label)"
    )
    if label_range.least == label_range.greatest:
        return {
            "intercept": float("inf" if label_range.least else "-inf"),
            **dict.fromkeys(features, 0.0),
        }
    model = LogisticRegression(
        regParam=2 * l2_penalty,
        standardization=False,
        weightCol="weight",
        tol=1e-14,
        maxIter=500,
    ).fit(training)
    return {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def logistic(weights: dict[str, float]) -> Column:
    """Compute a row's predicted probability using weights from `fit_weights`."""
    terms = (
        col(name) * weight for name, weight in weights.items() if name != "intercept"
    )
    return 1 / (1 + exp(-sum(terms, lit(weights["intercept"]))))


def held_out_probabilities(
    examples: DataFrame,
    features: Sequence[str],
    database_col: str,
    model_dir: str,
    l2_penalty: float = 1e-3,
) -> DataFrame:
    """Add an out-of-fold `probability`, predicted by a model trained without labels from the row's database.

    `label` is boolean, or null for rows that are only scored. String and boolean features are treated as categorical.
    Labelled databases are assigned to folds round-robin in order of size, and each fold's model is saved as
    `fold=<number>` in `model_dir`. If the training folds contain only one class, that label is the prediction.
    """
    database_counts = examples.groupBy(database_col).agg(
        count("*").alias("size"), count("label").alias("labels")
    )
    ranked_databases = with_offsets(
        database_counts.filter("labels > 0"), [desc("size"), database_col]
    )
    folds = ranked_databases.selectExpr(
        database_col, f"pmod(offset, {NUM_FOLDS}) AS fold"
    )
    with_folds = lookup_join(examples, folds, [database_col], "left").fillna(
        NUM_FOLDS - 1, ["fold"]
    )

    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    training = materialize(
        hasher.transform(
            _aggregate_weighted_examples(with_folds, [*features, "fold"])
        ).drop(*features)
    )
    fold_labels = training.select("fold", "label").distinct().collect()

    def score_fold(fold: int) -> DataFrame:
        held_out = with_folds.filter(col("fold") == fold)
        labels = {label for other_fold, label in fold_labels if other_fold != fold}
        if len(labels) < 2:
            return held_out.select(
                *examples.columns,
                lit(min(labels, default=DEFAULT_PROBABILITY)).alias("probability"),
            )
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, weightCol="weight", tol=1e-4
        )
        model = PipelineModel(
            [hasher, estimator.fit(training.filter(col("fold") != fold))]
        )
        model.save(f"{model_dir}/fold={fold}")
        return model.transform(held_out).select(
            *examples.columns, vector_to_array("probability")[1].alias("probability")
        )

    return union_all(
        run_concurrently(
            examples.sparkSession,
            *(partial(score_fold, fold) for fold in range(NUM_FOLDS)),
        )
    )


def area_under_curve(scored: DataFrame, label: str, score: str) -> float:
    """Compute the area under the ROC curve for a score against a boolean label."""
    predictions = scored.select(
        col(label).cast("double").alias("label"), col(score).alias("rawPrediction")
    ).dropna()
    return BinaryClassificationEvaluator().evaluate(predictions)
