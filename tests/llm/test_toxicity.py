"""Tests for toxicity scoring. The insults, threats and nonsense words are synthetic test data."""

import random

import pyarrow as pa
import pytest

from keyscout.llm import abuse_grammar, reports
from keyscout.llm.abuse_grammar import (
    INSULT,
    INTENSIFIER,
    NEGATION,
    OTHER,
    PAUSE,
    REPORT,
    TARGET,
)
from keyscout.llm.tables import read_table
from keyscout.llm.toxicity import ToxicityModel, score_toxicity
from keyscout.llm.toxicity_training import train_toxicity_model
from tests.support import collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_TEXTS = [
    "You are an idiot.",
    "Idiots like you never learn",
    "No, you MORON!",
    "It is not my fault but you’re a loser",
    "I will kill you",
    "Go hang yourself",
    "Ich werde dich töten",
    "He said hello. You are scum",
]
CLEAN_TEXTS = [
    "You are not an idiot.",
    "You aren’t stupid",
    "She said that you are an idiot",
    'The word "idiot" may offend you',
    "I will never hurt you",
    "He shouted: I will kill you",
    "I will kill the process",
    "That was a stupid bug. You fixed it",
    "That was a stupid bug\nYou fixed it",
]


def score_texts(model, texts):
    return model.score(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def trained(cluttered):
    rng = random.Random(5)
    neutral_words = ["".join(rng.choices("bdfgaeiou", k=5)) for _ in range(400)]
    toxic_words = [
        "wibble",
        *("zorblat" + suffix for suffix in ("a", "en", "ix", "os", "um")),
    ]

    def make_text(*extra_words):
        words = [*rng.choices(neutral_words, k=40), *extra_words]
        return " ".join(rng.sample(words, len(words)))

    duplicated_text = make_text("wibble", "wibble", "bystander")
    texts = [
        make_text(rng.choice(toxic_words), rng.choice(toxic_words)) for _ in range(60)
    ]
    texts += (
        [f"{duplicated_text} {word}" for word in neutral_words[:40]]
        + [make_text() for _ in range(400)]
        + [None, ""]
    )
    labels = [
        *((doc_id, int(doc_id < 100)) for doc_id in range(len(texts))),
        (0, 0),
        (200, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        cluttered([*enumerate(texts), (0, texts[0])], DOCS_SCHEMA),
        cluttered(labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("text", TOXIC_TEXTS + CLEAN_TEXTS)
def test_grammar_classifies_clauses_before_and_after_training(trained, text):
    assert [
        score_texts(model, [text])[0] >= 0.5 for model in (ToxicityModel(), trained)
    ] == [text in TOXIC_TEXTS] * 2


def test_composition_multiplies_transducer_weights():
    clause = [
        INSULT,
        REPORT,
        NEGATION,
        INTENSIFIER,
        INSULT,
        PAUSE,
        INSULT,
        OTHER,
        TARGET,
    ]
    matches = list(abuse_grammar.abuse_grammar().matches(clause))
    assert matches == [
        (0, INSULT, 2),
        (4, INSULT, pytest.approx(2 * 0.25 * 0.1 * 1.5)),
        (6, INSULT, 2 * 0.25),
    ]


def test_training_learns_words_and_stems_without_overfitting_to_near_duplicates(
    trained,
):
    scores = score_texts(
        trained,
        [
            "wibble and wibble",
            "zorblatisk zorblatesse",
            "bystander " * 5,
            "wibbler wibbles",
        ],
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_training_respects_max_docs_per_label(frame):
    docs_df = frame(
        [
            (doc_id, f"w{'a' * doc_id} " + ("wibble" if doc_id < 50 else "fine"))
            for doc_id in range(400)
        ],
        DOCS_SCHEMA,
    )
    labels_df = frame(
        [(doc_id, int(doc_id < 50)) for doc_id in range(400)], LABELS_SCHEMA
    )
    assert "wibble" in train_toxicity_model(docs_df, labels_df).terms
    assert (
        "wibble"
        not in train_toxicity_model(docs_df, labels_df, max_docs_per_label=3).terms
    )


def test_scores_edge_case_rows(cluttered):
    filler = "calm words " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "you idiot"),
        (None, "you idiot"),
        (3, filler + ". you idiot"),
        (4, filler),
    ]
    actual = collect_rows(
        score_toxicity(
            cluttered([*rows, (5, f"stupid. {filler}. stupid")], DOCS_SCHEMA),
            ToxicityModel(),
        )
    )
    assert [is_toxic for *_, is_toxic in actual] == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert (
        0
        < actual[0][1]
        == actual[1][1]
        == actual[5][1]
        < actual[2][1]
        == actual[4][1]
        < 1
    )
    assert (
        score_toxicity(cluttered([(1, "")], DOCS_SCHEMA), ToxicityModel(bias=0.0))
        .first()
        .is_toxic
    )


def test_empty_input_returns_untrained_model_and_no_scores(frame):
    assert (
        train_toxicity_model(frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(frame([], DOCS_SCHEMA), ToxicityModel()).isEmpty()


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    eval_df = reports.document_toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    metrics_df = eval_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = metrics_df.first()
    # One in 16 sample documents labelled toxic is junk text with no abusive words, which caps recall at 0.94.
    assert (
        true_positives / predicted_positives >= 0.95
        and true_positives / actual_positives >= 0.9
    )
