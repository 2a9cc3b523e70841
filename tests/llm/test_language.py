"""Tests for language identification. The two toy languages are synthetic."""

import math

import pyarrow as pa
import pytest

from keyscout.llm import language, reports
from keyscout.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from keyscout.llm.tables import read_table
from tests.support import collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LABELLED_SCHEMA = "text STRING, lang STRING"
TRAINING_ROWS = [("Kalo kalo kalo mira ok", "aa"), ("zunt zunte kalon ok OK", "bb")]
TRAINING_ROWS += [(None, "aa"), ("12", "cc"), ("qq", None)]


@pytest.fixture(scope="module")
def model(cluttered):
    return train_language_model(cluttered(TRAINING_ROWS, LABELLED_SCHEMA))


def predict(model, text):
    return tuple(model.predict(pa.array([text]))[0].as_py().values())


def test_known_word_is_scored_by_relative_frequency(model):
    assert model.languages == ["aa", "bb"]
    assert predict(model, "ok") == ("bb", pytest.approx(2 / 3))
    assert predict(model, "ok, OK!") == (
        "bb",
        pytest.approx(1 / (1 + 0.5 ** math.sqrt(2))),
    )


def test_known_word_takes_precedence_over_ngrams(model):
    assert [predict(model, word)[0] for word in ("kalon", "kalos")] == ["bb", "aa"]


@pytest.mark.parametrize(
    "word, lang",
    [
        ("zuntx", "bb"),
        ("xirax", "aa"),
        ("xunx", "bb"),
        ("xmx", "aa"),
        ("mmmzunt", "bb"),
    ],
)
def test_unknown_word_backs_off_to_longest_known_ngrams(model, word, lang):
    assert predict(model, word) == (lang, pytest.approx(1, abs=0.01))


def test_ties_resolve_to_first_language_in_sort_order(frame):
    model = train_language_model(
        frame([("same", "bb"), ("same", "aa")], LABELLED_SCHEMA)
    )
    assert predict(model, "same") == ("aa", 0.5)


def test_identifies_and_filters_edge_case_rows(cluttered, model):
    long_text = "mira " * 1_000 + "zunt" * 1_200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "语言"),
        (None, "kalo"),
        (6, "zunt"),
        (6, "zunt"),
        (7, long_text),
    ]
    docs_df = cluttered(rows, DOCS_SCHEMA)
    predictions = [
        (doc_id, lang, round(score))
        for doc_id, lang, score in collect_rows(identify_languages(docs_df, model))
    ]
    assert predictions == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0),
        (None, "aa", 1),
    ] + [(doc_id, "bb", 1) for doc_id in (6, 6, 7)]
    filtered_df = filter_by_language(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_rows(filtered_df.select("doc_id", "text")) == rows[4:]
    )


def test_handles_empty_training_set_and_empty_input(frame, model):
    untrained_model = train_language_model(frame([], LABELLED_SCHEMA))
    docs_df = frame([(1, "kalo"), (2, "!")], DOCS_SCHEMA)
    assert collect_rows(identify_languages(docs_df, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_rows(filter_by_language(docs_df, untrained_model)) == [(1, "kalo")]
    assert identify_languages(frame([], DOCS_SCHEMA), model).isEmpty()


def test_rejects_oversized_model(frame, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 10)
    with pytest.raises(ValueError, match="raise min_frequency"):
        train_language_model(frame(TRAINING_ROWS, LABELLED_SCHEMA))


def test_held_out_accuracy_meets_threshold(spark, sample):
    held_out_df = reports.document_languages(spark, sample).filter("held_out")
    eval_df = held_out_df.join(read_table(spark, sample, "documents"), "doc_id")
    metrics_df = eval_df.selectExpr(
        "avg(int(lang = lang_pred))", "count(*)", "min(score)", "max(score)"
    )
    accuracy, row_count, min_score, max_score = metrics_df.first()
    assert accuracy > 0.97 and row_count > 250 and 0 <= min_score <= max_score <= 1
