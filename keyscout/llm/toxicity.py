"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps tokens to the symbols of `abuse_grammar`. A matched clause is scored by multiplying the lexicon weights
of its insults and threats by the grammar's context weights, so `you idiot` scores far higher than `not an idiot` or
`she called him an idiot`. Only the highest-scoring passage counts, so surrounding clean text does not dilute the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from keyscout.llm import abuse_words
from keyscout.llm.abuse_grammar import (
    FUNCTION_TOKENS,
    INSULT,
    OTHER,
    STOP,
    VIOLENCE,
    Grammar,
    abuse_grammar,
)
from keyscout.llm.batches import null_to_empty, apply_arrow_udf
from keyscout.llm.words import WORD_PATTERN, tokenize

TOKEN_PATTERN = rf"""{WORD_PATTERN}(?:'(?:t|re|ll)\b)?|[.!?;,:"“”„«»]"""
PASSAGE_TOKENS = 400
THRESHOLD = 0.5

# A term that ends in this wildcard is a stem: it matches every word with that prefix.
STEM_MARKER = "*"

# Placeholder term that holds the weight for all threats. It is at index 0 in every lexicon.
ANY_THREAT = "<threat>"

# With these priors, an insult is toxic if it is targeted or occurs with another one; an explicit threat always is.
PRIOR_BIAS = -3.0
PRIOR_INSULT = 2.5
PRIOR_WEIGHTS = {ANY_THREAT: 5.0, **dict.fromkeys(abuse_words.INSULTS, PRIOR_INSULT)}


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, its lexicon of weighted `terms`, and a `bias` (the log odds of a text with no matches)."""

    terms: tuple[str, ...] = tuple(PRIOR_WEIGHTS)
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    bias: float = PRIOR_BIAS
    grammar: Grammar = field(default_factory=abuse_grammar, repr=False)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        log_odds = np.full(len(texts), self.bias)
        weights = np.array(self.weights)
        for text_idx, terms, factors in self.worst_passages(texts):
            log_odds[text_idx] += weights[terms] @ factors
        return pa.array(1 / (1 + np.exp(-log_odds)))

    def worst_passages(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (text index, term indices, grammar weights) for the highest-scoring passage of each matching text."""
        weights = np.array(self.weights)
        for text_idx, matches in groupby(self._matches(texts), itemgetter(0)):
            _, positions, terms, factors = map(np.array, zip(*matches))
            prefix_sums = np.concatenate([[0], np.cumsum(weights[terms] * factors)])
            ends = positions.searchsorted(positions + PASSAGE_TOKENS)
            best_start = (prefix_sums[ends] - prefix_sums[:-1]).argmax()
            yield text_idx, terms[best_start : ends[best_start]], factors[
                best_start : ends[best_start]
            ]

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, token position, term index, grammar weight) per match. Skip clauses that cannot match."""
        tokens = tokenize(
            pc.replace_substring(pc.replace_substring(texts, "\n", " . "), "’", "'"),
            TOKEN_PATTERN,
        )
        symbols, terms = self._look_up(tokens.vocabulary)
        symbols = symbols[tokens.codes]
        bounds = np.union1d(tokens.offsets, np.flatnonzero(symbols == STOP) + 1)
        clauses = np.unique(
            bounds.searchsorted(
                np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE)), "right"
            )
        )
        text_indices = tokens.offsets.searchsorted(bounds[clauses - 1], "right") - 1
        for text_idx, start, end in zip(
            text_indices.tolist(),
            bounds[clauses - 1].tolist(),
            bounds[clauses].tolist(),
        ):
            for offset, output, weight in self.grammar.matches(
                symbols[start:end].tolist()
            ):
                yield text_idx, start + offset, (
                    terms[tokens.codes[start + offset]] if output == INSULT else 0
                ), weight

    def _look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's grammar symbol and term index, preferring an exact match, then the longest stem."""
        lexicon = pa.array(self.terms)
        lengths = sorted(
            {len(term) - 1 for term in self.terms if term.endswith(STEM_MARKER)},
            reverse=True,
        )
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, n), STEM_MARKER, ""
            )
            for n in lengths
        )
        terms = pc.coalesce(
            *(pc.index_in(forms, lexicon) for forms in (vocabulary, *stems))
        )
        builtin = pa.array(FUNCTION_TOKENS.values()).take(
            pc.index_in(vocabulary, pa.array(FUNCTION_TOKENS.keys()))
        )
        symbols = pc.coalesce(builtin, pc.if_else(terms.is_valid(), INSULT, OTHER))
        return symbols.to_numpy().astype(np.int8), terms.fill_null(-1).to_numpy()


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Null, empty and unmatched texts get the minimum score."""
    return apply_arrow_udf(model.score, make_valid_utf8(null_to_empty(text)), "double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (`doc_id`, `score`, `is_toxic`) for each (`doc_id`, `text`) row. The `threshold` is inclusive."""
    scored = docs.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.withColumn("is_toxic", col("score") >= threshold)
