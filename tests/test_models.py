"""Tests for ML reports: fitted weights against a reference solver, and accuracy on held-out databases."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from keyscout.definitions import load_sql_definition
from keyscout.operators import learning
from keyscout.operators.features import SCORE_COMPONENTS
from keyscout.plans import models
from keyscout.schemas import COLUMN_KEY, PK_KEY
from keyscout.sources.tables import scan_table, table_location
from tests.support import entry, record, collect_rows, run_sql, write_inputs

EXAMPLES_SCHEMA = "database STRING, x DOUBLE, label BOOLEAN"


@pytest.fixture(scope="module")
def estate(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def keys(estate):
    return run_sql(estate, load_sql_definition("curated_keys")).to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_learned_weights_match_newton_solver(spark, estate, keys, tmp_path):
    result = keys.merge(
        models.learned_lookup_score(spark, estate, str(tmp_path)).toPandas(),
        on=[*PK_KEY, "curated"],
    )
    assert len(result) == len(keys)
    x = np.c_[np.ones(len(result)), result[SCORE_COMPONENTS]]
    y = result.curated.to_numpy(float)
    weights = np.zeros(5)
    ridge = np.diag([0, 0.01, 0.01, 0.01, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(x) + ridge,
            x.T @ (p - y) / len(x) + ridge @ weights,
        )
    assert result.probability.to_numpy() == pytest.approx(p, abs=1e-7)
    stored_weights = dict(collect_rows(scan_table(spark, f"{tmp_path}/score_weights")))
    assert stored_weights == pytest.approx(
        dict(zip(["intercept", *SCORE_COMPONENTS], weights)), abs=1e-5
    )


@pytest.mark.parametrize(
    "labels, probability",
    [([True, True], 1), ([False], 0), ([True, False, False, False], 0.25)],
)
def test_fit_on_constant_feature_predicts_base_rate(frame, labels, probability):
    examples = frame([("a", 1.0, label) for label in labels], EXAMPLES_SCHEMA)
    predictions = examples.select(
        learning.logistic(learning.fit_weights(examples, ["x"], 0.005))
    )
    assert collect_rows(predictions) == [pytest.approx((probability,), abs=1e-9)] * len(
        labels
    )


def test_held_out_database_is_scored_without_label_leakage(frame, tmp_path):
    def predict_probabilities(model_name, rows):
        scored = learning.held_out_probabilities(
            frame(rows, EXAMPLES_SCHEMA), ["x"], "database", str(tmp_path / model_name)
        )
        return {row[:2]: row[3] for row in collect_rows(scored)}

    correlated_rows = [("a", 1.0, True), ("a", 0.0, False)] * 50
    anticorrelated_rows = [("b", 1.0, False), ("b", 0.0, True)]
    two_db_probs = predict_probabilities(
        "two", [*correlated_rows, *anticorrelated_rows, ("c", 0.5, None)]
    )
    assert (
        two_db_probs["a", 1.0] < 0.5 < two_db_probs["a", 0.0]
        and two_db_probs["b", 0.0] < 0.5 < two_db_probs["b", 1.0]
    )
    assert 0 < two_db_probs["c", 0.5] < 1
    one_db_probs = predict_probabilities("one", [*correlated_rows, ("c", 1.0, None)])
    assert (
        one_db_probs["a", 0.0] == one_db_probs["a", 1.0] == 0.5 < one_db_probs["c", 1.0]
    )


def test_classifier_meets_fixed_score_auc_baseline_and_is_calibrated(
    spark, estate, keys, tmp_path
):
    result = keys.merge(
        models.lookup_classifier(spark, estate, str(tmp_path)).toPandas(),
        on=[*PK_KEY, "curated"],
    )
    aucs = {
        score: area_under_curve(result.curated, result[score])
        for score in ("probability", "pk_lookup_score")
    }
    assert (
        len(result) == len(keys)
        and aucs["probability"] >= aucs["pk_lookup_score"] - 0.01
    )
    assert result.probability.mean() == pytest.approx(result.curated.mean(), abs=0.05)
    assert dict(
        collect_rows(scan_table(spark, f"{tmp_path}/lookup_model_quality"))
    ) == pytest.approx(aucs, abs=0.005)
    fold_dirs = sorted(
        Path(table_location(spark, f"{tmp_path}/lookup_models")).glob("fold=*")
    )
    assert (
        len(fold_dirs) == learning.NUM_FOLDS
        and PipelineModel.load(str(fold_dirs[0])).stages[-1].numClasses == 2
    )


def test_payload_suggestions_outperform_data_type_baseline(spark, estate):
    columns = pd.read_parquet(f"{estate}/catalog_columns.parquet")
    result = columns.merge(
        models.suggest_payload_columns(spark, estate).toPandas(), on=COLUMN_KEY
    )
    assert len(result) == len(columns) and result.probability.between(0, 1).all()
    labelled = result.dropna(subset="chosen").astype({"chosen": bool})
    type_baseline = labelled.groupby("data_type").chosen.transform("mean")
    assert area_under_curve(labelled.chosen, labelled.probability) > area_under_curve(
        labelled.chosen, type_baseline
    )


def test_reference_matching_outperforms_exact_name_baseline_on_held_out_relationships(
    spark, estate
):
    result = models.learned_reference_matching(spark, estate).toPandas()
    assert not result.duplicated(COLUMN_KEY).any()
    curated = result.dropna(subset="agrees_with_curators").astype(
        {"agrees_with_curators": bool}
    )
    name_baseline = curated.agrees_with_curators & (
        curated.column_name == curated.column_name_pk
    )
    assert curated.agrees_with_curators.mean() > max(0.85, name_baseline.mean())


def test_reference_matching_suggests_key_from_three_values_and_retains_unmatched_columns(
    spark, tmp_path
):
    columns = [("Colour", "Code"), ("Ticket", "ShadeId"), ("Ticket", "StrayId")]
    tickets = [
        record(record_id, "Ticket", {"ShadeId": code, "StrayId": "x"})
        for record_id, code in enumerate("rgb")
    ]
    estate = write_inputs(
        tmp_path,
        catalog_columns=[
            ("shop", "sales", *column, 1, "varchar", True) for column in columns
        ],
        key_constraints=[("shop", "sales", "Colour", "Code", "pk", "PK", 1)],
        source_records=tickets
        + [
            record(record_id, "Colour", {"Code": code})
            for record_id, code in enumerate("rgby", 10)
        ],
        relationships=[entry("Ticket", "StrayId", "Colour", "Code")],
    )
    suggestions = models.learned_reference_matching(spark, estate)
    assert sorted(
        collect_rows(
            suggestions.select("column_name", "table_name_pk", "agrees_with_curators")
        )
    ) == [
        ("ShadeId", "Colour", None),
        ("StrayId", None, False),
    ]
