"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log relative frequency in each language. An out-of-vocabulary word
gets the mean score of its highest-order known n-grams. A text is assigned the language with the highest total score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, struct

from keyscout.llm.batches import MAX_CHUNK_BYTES, null_to_empty, apply_arrow_udf, pieces
from keyscout.llm.groups import join_groups
from keyscout.llm.words import tokenize
from keyscout.sources.scratch import delete_scratch_files, collect_aggregates, spill

UNDETERMINED = "und"
MAX_ORDER = 4
MIN_FREQUENCY = 5e-6
MAX_MODEL_CELLS = 50_000_000

# Below 0.5 so that a text split evenly between two known languages is not rejected.
MIN_SCORE = 0.4

# Smoothing: a feature unseen in a language is assigned the model's minimum frequency times this factor.
UNSEEN_FACTOR = 0.1

# The n-gram order reserved for whole-word features.
WORD_FEATURE_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """A feature vocabulary and a log-frequency matrix, with one column per language, for each n-gram order."""

    languages: list[str]
    features: list[pa.Array]
    log_frequencies: list[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return (`lang_pred`, `score`) for each text."""
        tokens = tokenize(texts)
        word_counts = np.diff(tokens.offsets)
        text_idx = tokens.owners()
        lang_idx = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            scores, is_scored = self._score_words(tokens.vocabulary)
            totals = np.stack(
                [
                    np.bincount(text_idx, column[tokens.codes], len(texts))
                    for column in scores.T
                ],
                axis=1,
            )
            scored_counts = np.bincount(text_idx, is_scored[tokens.codes], len(texts))
            # Words are not independent, so use sqrt(n) as the effective sample size of n words.
            logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
                np.maximum(scored_counts, 1)
            )[:, None]
            confidence = (
                scored_counts / np.maximum(word_counts, 1) / np.exp(logits).sum(axis=1)
            )
            lang_idx = np.where(word_counts > 0, totals.argmax(axis=1), lang_idx)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang_pred", "score"]
        )

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per language and a mask of the words with at least one known feature."""
        scores = np.zeros((len(words), len(self.languages)))
        is_scored = np.zeros(len(words), bool)
        for order in (WORD_FEATURE_ORDER, *range(len(self.features) - 1, 0, -1)):
            unscored = np.flatnonzero(~is_scored)
            word_idx, features = _extract_features(words.take(unscored), order)
            rows = pc.index_in(features, self.features[order]).fill_null(-1).to_numpy()
            word_idx = word_idx[rows >= 0]
            rows = rows[rows >= 0]
            n_known = np.bincount(word_idx, minlength=len(unscored))
            for lang_idx, column in enumerate(self.log_frequencies[order].T):
                scores[unscored, lang_idx] = np.bincount(
                    word_idx, column[rows], len(unscored)
                ) / np.maximum(n_known, 1)
            is_scored[unscored] = n_known > 0
        return scores, is_scored


def train_language_model(
    docs: DataFrame, max_order: int = MAX_ORDER, min_frequency: float = MIN_FREQUENCY
) -> LanguageModel:
    """Train a model on all (`text`, `lang`) rows with a non-null `lang`. Rows are not deduplicated.

    Features below `min_frequency` are pruned, leaving at most 1 / min_frequency per language and order for any corpus
    size. The model size is checked before collecting it, and ValueError is raised if it exceeds `MAX_MODEL_CELLS`.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", make_valid_utf8(null_to_empty("text")).alias("text")
    )
    word_counts = labelled.mapInArrow(
        _count_words, "lang STRING, feature STRING, seen BIGINT"
    )
    word_counts = word_counts.groupBy("lang", "feature").agg(
        F.sum("seen").alias("seen")
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(max_order + 1):
                word_idx, features = _extract_features(batch["feature"], order)
                counts = _sum_feature_counts(
                    batch["lang"].take(word_idx), features, batch["seen"].take(word_idx)
                )
                yield from counts.append_column(
                    "order", pa.repeat(order, len(counts))
                ).to_batches()

    counts = word_counts.mapInArrow(
        count_features, "lang STRING, feature STRING, seen BIGINT, order BIGINT"
    )
    counts = spill(
        counts.groupBy(struct("lang", "order").alias("kind"), "feature").agg(
            F.sum("seen").alias("seen")
        )
    )
    totals = spill(
        counts.groupBy("kind").agg(
            F.sum("seen").alias("total"), count("*").alias("group_size")
        )
    )
    frequencies = join_groups(counts, totals, "kind").selectExpr(
        "kind.*", "feature", "seen / total AS frequency"
    )
    frequent_features = frequencies.filter(col("frequency") >= min_frequency)
    if (
        collect_aggregates(
            frequent_features, cells="count(*) * count(DISTINCT lang)"
        ).cells
        > MAX_MODEL_CELLS
    ):
        raise ValueError(
            "the model is too large to send to every task; raise min_frequency"
        )
    model = _build_model(
        frequent_features.toArrow(), max_order, np.log(min_frequency * UNSEEN_FACTOR)
    )
    delete_scratch_files(counts, totals)
    return model


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict the language of a whole text, returning a struct of `lang_pred` and `score`.

    The score, from 0 to 1, is the top language's normalized likelihood times the fraction of words that the model
    could score. Ties go to the language that sorts first. The result is `und` with score 0 if the text is null or
    has no letters, or if the model is empty.
    """
    return apply_arrow_udf(
        model.predict,
        make_valid_utf8(null_to_empty(text)),
        "STRUCT<lang_pred: STRING, score: DOUBLE>",
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Apply `predict_language` to each (`doc_id`, `text`) row and return (`doc_id`, `lang_pred`, `score`)."""
    return docs.select("doc_id", predict_language("text", model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, that score at least `min_score` for one of the model's languages.

    An empty model filters out only the texts that contain no letters.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(predict_language("text", model)["score"] >= min_score)


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return (source word indices, features) for one n-gram order. Space padding marks word boundaries."""
    if order == WORD_FEATURE_ORDER or not len(words):
        return np.arange(len(words)), words
    padded = words if order == 1 else pc.binary_join_element_wise(" ", words, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    word_idx = [
        np.flatnonzero(lengths >= start + order)
        for start in range(max(1, lengths.max() - order + 1))
    ]
    ngrams = [
        pc.utf8_slice_codeunits(padded.take(rows), start, start + order)
        for start, rows in enumerate(word_idx)
    ]
    return np.concatenate(word_idx), pa.concat_arrays(ngrams)


def _sum_feature_counts(
    languages: pa.Array, features: pa.Array, seen: pa.Array
) -> pa.Table:
    counts = pa.table({"lang": languages, "feature": features, "seen": seen})
    sums = counts.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("seen", "sum")]
    )
    return sums.rename_columns({"seen_sum": "seen"})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in pieces(
                texts, pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES
            ):
                words, codes, _ = tokenize(chunk)
                counts.append(
                    (
                        pa.repeat(language, len(words)),
                        words,
                        pa.array(np.bincount(codes)),
                    )
                )
        if counts:
            yield from _sum_feature_counts(
                *map(pa.concat_arrays, zip(*counts))
            ).to_batches()


def _build_model(
    frequencies: pa.Table, max_order: int, unseen_log_frequency: float
) -> LanguageModel:
    languages = sorted(frequencies["lang"].unique().to_pylist())
    features, log_frequencies = [], []
    for order in range(max_order + 1):
        rows = frequencies.filter(pc.field("order") == order)
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        lang_idx = pc.index_in(
            rows["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        matrix = np.full(
            (len(encoded.dictionary), len(languages)), unseen_log_frequency, np.float32
        )
        matrix[encoded.indices.to_numpy(), lang_idx] = np.log(
            rows["frequency"].to_numpy()
        )
        features.append(encoded.dictionary)
        log_frequencies.append(matrix)
    return LanguageModel(languages, features, log_frequencies)
