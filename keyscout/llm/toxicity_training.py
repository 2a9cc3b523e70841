"""Training of the toxicity grammar's lexicon and term weights on labelled documents.

Words and stems that are much more frequent in toxic documents are added to the built-in insults. The grammar is then
applied to the training documents, and a logistic regression on its matches fits a weight for each term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    ln,
    make_valid_utf8,
    substring,
    when,
    zeroifnull,
)

from keyscout.llm.batches import MAX_CHUNK_BYTES, null_to_empty, apply_arrow_udf, pieces
from keyscout.llm.sampling import bounded_sample
from keyscout.llm.simhash import shingle_hashes
from keyscout.llm.toxicity import (
    PRIOR_BIAS,
    PRIOR_INSULT,
    PRIOR_WEIGHTS,
    STEM_MARKER,
    ToxicityModel,
)
from keyscout.llm.words import tokenize
from keyscout.sources.scratch import collect_aggregates, scratch_scope, spill

MAX_DOCS_PER_LABEL = 10_000
MAX_TERMS = 1_000

# A term must be MIN_LIFT times as frequent in toxic documents as in clean ones, with a log-likelihood ratio of at least
# MIN_EVIDENCE nats against a baseline lift of CHANCE_LIFT, which topic or language alone can easily produce.
MIN_LIFT = 10
CHANCE_LIFT = 3
MIN_EVIDENCE = 8
STEM_LENGTHS = range(4, 9)
MIN_STEM_FORMS = 4

# Odd multipliers that derive several MinHash permutations from a single shingle hash.
MIN_HASH_FACTORS = (
    1,
    0x9E3779B97F4A7C15,
    0xBF58476D1CE4E5B9,
    0x94D049BB133111EB,
    0xD6E8FEB86659FD93,
)

REGULARIZATION_STRENGTH = 0.02
GRADIENT_STEPS = 1_500


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = MAX_DOCS_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on (`doc_id`, `text`) and (`doc_id`, `toxic`), using at most `max_docs_per_label` documents per label.

    Documents are sampled by a hash of the id. Rows with a null id or label are skipped, an id with both labels is
    toxic, and duplicate ids use the minimum text. The untrained model is returned unless both labels are present.
    Only the sample's matches are collected to the driver: at most one value per document and term.
    """
    model = ToxicityModel()
    with scratch_scope():
        sample = _sample_per_label(docs, labels, max_docs_per_label)
        train_docs = sample.join(
            broadcast(_find_near_duplicate_ids(sample)), "doc_id", "left_anti"
        )
        if collect_aggregates(train_docs, labels="count(DISTINCT toxic)").labels < 2:
            return model
        terms = tuple(
            dict.fromkeys(
                [*model.terms, *_select_predictive_terms(train_docs, max_terms)]
            )
        )
        model = replace(model, terms=terms, weights=(1.0,) * len(terms))
        # The highest-scoring passage depends on the weights, so select it again and refit after the first pass.
        return _refit(_refit(model, train_docs), train_docs)


def _sample_per_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = spill(labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic")))
    toxic, clean = (
        bounded_sample(labels.filter(label), per_label, "doc_id")
        for label in ("toxic", "NOT toxic")
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    return spill(
        sampled.groupBy("doc_id", "toxic").agg(
            make_valid_utf8(null_to_empty(F.min("text"))).alias("text")
        )
    )


def _find_near_duplicate_ids(sample: DataFrame) -> DataFrame:
    """Find ids that share most MinHash values with smaller ids. Duplicates would make a text's words appear toxic."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        factors = np.array(MIN_HASH_FACTORS, np.uint64)
        rehashed = (
            np.outer(factors, shingle_hashes(text)).view(np.int64)
            for text in texts.to_pylist()
        )
        return pa.array(
            [hashes.min(axis=1, initial=2**63 - 1) for hashes in rehashed],
            pa.list_(pa.int64()),
        )

    signature = apply_arrow_udf(
        compute_minhashes, col("text").cast("binary"), "ARRAY<BIGINT>"
    )
    hashed = sample.select("doc_id", "toxic", explode_outer(signature).alias("hash"))
    with_min_id = hashed.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("hash", "toxic"))
    )
    collision_counts = with_min_id.filter("first < doc_id").groupBy("doc_id").count()
    return spill(
        collision_counts.filter(col("count") > len(MIN_HASH_FACTORS) / 2).select(
            "doc_id"
        )
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["toxic"].unique():
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            for chunk in pieces(
                texts, pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES
            ):
                tokens = tokenize(chunk)
                freqs = np.bincount(
                    pc.unique(
                        tokens.codes.astype(np.int64) << 32 | tokens.owners()
                    ).to_numpy()
                    >> 32
                )
                yield pa.record_batch(
                    {
                        "word": tokens.vocabulary,
                        "toxic": pa.repeat(label, len(freqs)),
                        "docs": freqs,
                    }
                )


def _select_predictive_terms(train_docs: DataFrame, max_terms: int) -> list[str]:
    """Select the words and stems most predictive of toxicity. If one stem prefixes another, keep the higher-ranked."""
    words = train_docs.select("text", "toxic").mapInArrow(
        _count_documents, "word STRING, toxic BOOLEAN, docs BIGINT"
    )
    label_counts = [
        expr("sum(IF(toxic, docs, 0)) AS toxic"),
        expr("sum(IF(toxic, 0, docs)) AS clean"),
    ]
    words = spill(words.groupBy("word").agg(*label_counts))
    odds = collect_aggregates(
        words, odds="(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(clean), 0) + 1)"
    ).odds

    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit(STEM_MARKER)))
        for n in STEM_LENGTHS
    )
    terms = (
        words.withColumn("term", explode(array("word", *stems)))
        .dropna()
        .groupBy("term")
    )
    terms = terms.agg(
        *map(
            expr,
            [
                "sum(toxic) AS toxic",
                "sum(clean) AS clean",
                "count_if(toxic > 0) AS forms",
            ],
        )
    )
    baseline_rate = CHANCE_LIFT * odds / (CHANCE_LIFT * odds + 1)
    llr = sum(
        zeroifnull(col(label) * ln(col(label) / expr("toxic + clean") / expected))
        for label, expected in (("toxic", baseline_rate), ("clean", 1 - baseline_rate))
    )
    candidates = terms.filter(
        (col("toxic") >= MIN_LIFT * odds * col("clean"))
        & (llr >= MIN_EVIDENCE)
        & (~col("term").endswith(STEM_MARKER) | (col("forms") >= MIN_STEM_FORMS))
    )
    ranked = (
        candidates.orderBy(llr.desc(), length("term").desc(), "term")
        .limit(max_terms)
        .select("term")
        .collect()
    )

    selected_terms, selected_stems = [], []
    for (term,) in ranked:
        if term.endswith(STEM_MARKER):
            stem = term.removesuffix(STEM_MARKER)
            if any(
                stem.startswith(other) or other.startswith(stem)
                for other in selected_stems
            ):
                continue
            selected_stems.append(stem)
        selected_terms.append(term)
    return selected_terms


def _refit(model: ToxicityModel, train_docs: DataFrame) -> ToxicityModel:
    def extract_features(texts: pa.Array) -> pa.Array:
        features = [[] for _ in texts]
        for text_idx, terms, factors in model.worst_passages(texts):
            unique_terms, inverse = np.unique(terms, return_inverse=True)
            features[text_idx] = list(
                zip(unique_terms.tolist(), np.bincount(inverse, factors).tolist())
            )
        return pa.array(
            features, pa.list_(pa.struct({"term": pa.int32(), "factor": pa.float32()}))
        )

    matches = apply_arrow_udf(
        extract_features, col("text"), "ARRAY<STRUCT<term: INT, factor: FLOAT>>"
    )
    table = (
        train_docs.select("doc_id", "toxic", matches.alias("matches"))
        .toArrow()
        .sort_by("doc_id")
    )
    matches = table["matches"].combine_chunks()
    docs = matches.value_parent_indices().to_numpy()
    terms, factors = (column.to_numpy() for column in matches.flatten().flatten())

    # A word's weight is its stem's coefficient plus its own, so a stem is trained on all of its word forms.
    stems = _stem_indices(model.terms)
    priors = np.where(
        stems < 0,
        [PRIOR_WEIGHTS.get(term, PRIOR_INSULT) / -PRIOR_BIAS for term in model.terms],
        0,
    )
    stemmed = np.flatnonzero(stems[terms] >= 0)
    coo = (
        np.append(docs, docs[stemmed]),
        np.append(terms, stems[terms[stemmed]]),
        np.append(factors, factors[stemmed]),
    )
    coefs, bias = _logistic_regression(*coo, table["toxic"].to_numpy(), priors)
    return replace(
        model,
        weights=tuple((coefs + np.where(stems >= 0, coefs[stems], 0)).tolist()),
        bias=bias,
    )


def _stem_indices(terms: tuple[str, ...]) -> np.ndarray:
    """Return the index of a matching stem for each word in `terms`, and -1 for all other terms."""
    stems = {
        term.removesuffix(STEM_MARKER): idx
        for idx, term in enumerate(terms)
        if term.endswith(STEM_MARKER)
    }
    matches = (
        next((stems[term[:n]] for n in STEM_LENGTHS if term[:n] in stems), -1)
        for term in terms
    )
    return np.array(
        [-1 if stem_idx == idx else stem_idx for idx, stem_idx in enumerate(matches)]
    )


def _logistic_regression(
    docs: np.ndarray,
    terms: np.ndarray,
    factors: np.ndarray,
    is_toxic: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias on a sparse COO matrix, using projected gradient descent with Adam steps.

    Weights are regularized towards their `priors`, given as multiples of the log-odds increase that makes a text
    toxic. A term with little training data therefore keeps its effect regardless of the fitted bias.
    """
    params = np.append(priors * -PRIOR_BIAS, PRIOR_BIAS)
    momentum, second_moment = np.zeros((2, len(params)))
    for step in range(GRADIENT_STEPS):
        weights, bias = params[:-1], params[-1]
        errors = (
            1
            / (
                1
                + np.exp(
                    -bias - np.bincount(docs, factors * weights[terms], len(is_toxic))
                )
            )
            - is_toxic
        )
        gradient = np.append(
            np.bincount(terms, factors * errors[docs], len(weights)), errors.sum()
        )
        gradient += REGULARIZATION_STRENGTH * (
            params - np.append(priors * max(-bias, -PRIOR_BIAS), PRIOR_BIAS)
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            0.1
            * (1 - step / GRADIENT_STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
