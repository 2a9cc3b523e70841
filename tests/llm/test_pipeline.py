"""Tests for each stage of the corpus pipeline. All documents are synthetic."""

import hashlib
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from keyscout.llm import batches, bpe, language
from keyscout.llm.tables import SCHEMAS
from keyscout.session import session_settings
from keyscout.sources.scratch import spill
from tests.support import row_multiset, collect_rows, write_rows

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
LARGE_BATCH_SETTINGS = {BATCH_BYTES: "64m", SCAN_ROWS: "4096"}


def documents():
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiklmnost", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=30 + doc_id)) for doc_id in range(60)]
    rows = [
        (doc_id, text, "aa", "abc"[doc_id % 3], len(text))
        for doc_id, text in enumerate(texts)
    ]
    edge_cases = [
        (100, texts[0].upper()),
        (101, texts[3].replace(" ", "\n")),
        (102, None),
        (103, ""),
        (104, "1 2 3"),
    ]
    edge_cases.append((None, "kalo" * 300_000))
    return [
        *rows,
        rows[6],
        *((doc_id, text, None, None, None) for doc_id, text in edge_cases),
    ]


def run_stages(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = spill(stage(spark, docs_df, "unused"))
    return results


@pytest.fixture(scope="module")
def results(spark, cluttered):
    return run_stages(spark, cluttered(documents(), DOCUMENTS_SCHEMA))


def ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))


def test_each_filter_stage_removes_only_expected_rows(results):
    input_ids = Counter(row[0] for row in documents())
    after_language_id, after_exact_dedup, after_near_dedup = (
        ids(results[name]) for name in list(results)[:3]
    )
    assert after_language_id == input_ids - Counter([102, 103, 104])
    assert after_exact_dedup == after_language_id - Counter([0, 6])
    assert after_near_dedup == after_exact_dedup - Counter([101])


def test_source_weights_are_applied_and_every_copy_is_encoded(results):
    word_counts, expected = Counter(), Counter()
    for doc_id, source, text in collect_rows(
        results["mix_sources"].select("doc_id", "source", "text")
    ):
        word_counts[source] += len(text.split())
        expected[doc_id, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert word_counts[None] == 3 * 31
    assert [word_counts[source] / word_counts["c"] for source in "ab"] == pytest.approx(
        [5, 2], rel=0.1
    )
    assert (
        row_multiset(results["byte_bpe"].select("doc_id", "decoded_sha256")) == expected
    )


def test_all_stages_except_last_preserve_schema(results, cluttered):
    assert all(
        docs_df.dtypes == cluttered([], DOCUMENTS_SCHEMA).dtypes
        for docs_df in list(results.values())[:-1]
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, results, tmp_path):
    write_rows(tmp_path / "documents.parquet", documents(), DOCUMENTS_SCHEMA)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert row_multiset(encoded_df.drop("token_ids")) == row_multiset(
        results["byte_bpe"].drop("token_ids")
    )


def test_every_stage_handles_empty_input(spark, frame):
    assert all(
        docs_df.isEmpty()
        for docs_df in run_stages(spark, frame([], DOCUMENTS_SCHEMA)).values()
    )


@pytest.mark.parametrize(
    "name, rows",
    [
        ("language_id", 1_000),
        ("exact_dedup", 1),
        ("simhash_near_dedup", 1),
        ("byte_bpe", 1_000),
    ],
)
def test_arrow_batches_sent_to_python_fit_in_one_chunk(spark, monkeypatch, name, rows):
    split_into_chunks = batches.pieces

    def require_single_chunk(values, sizes, limit):
        (chunk,) = split_into_chunks(values, sizes, limit)
        return [chunk]

    for module in (batches, bpe, language):
        monkeypatch.setattr(module, "pieces", require_single_chunk)
    columns = "id AS doc_id", "repeat('kalomira zunte ', 700) AS text", "'aa' AS lang"
    docs_df = spill(spark.range(1_000, numPartitions=1).selectExpr(*columns))
    with session_settings(spark, LARGE_BATCH_SETTINGS):
        assert (
            spill(dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")).count()
            == rows
        )


def test_unused_arrow_memory_is_released_after_each_chunk(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    chunks = batches.pieces(pa.array(list("abcde")), np.ones(5, int), 2)
    actual = [
        ("".join(chunk.to_pylist()), pool.release_unused.call_count) for chunk in chunks
    ]
    assert (
        actual == [("ab", 0), ("cd", 1), ("e", 2)]
        and pool.release_unused.call_count == 3
    )


def test_stage_preserves_smaller_batch_size_settings(spark, frame):
    small_batch_settings = {BATCH_BYTES: "1024", SCAN_ROWS: "16"}
    with session_settings(spark, small_batch_settings):
        corpus_pipeline.tokenize(spark, frame([], DOCUMENTS_SCHEMA), "unused")
        assert {
            name: spark.conf.get(name) for name in small_batch_settings
        } == small_batch_settings


def test_run_restores_batch_size_settings(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", documents()[:1], DOCUMENTS_SCHEMA)
    with session_settings(spark, LARGE_BATCH_SETTINGS):
        corpus_pipeline.run(spark, str(tmp_path))
        assert {
            name: spark.conf.get(name) for name in LARGE_BATCH_SETTINGS
        } == LARGE_BATCH_SETTINGS
