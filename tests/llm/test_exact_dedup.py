"""Tests for exact deduplication. Inline texts are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from keyscout.llm import reports
from keyscout.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.support import (
    assert_same_table,
    row_multiset,
    executed_plan,
    collect_rows,
    run_sql,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_ROWS = [
    (1, "Same"),
    (5, "sAME"),
    (5, "sAME"),
    (None, "same"),
    (2, None),
    (3, ""),
    (4, "É"),
    (6, "é"),
    (None, "same "),
]


@pytest.mark.parametrize("counters", [1, 3, 10_000])
def test_edge_case_results_are_independent_of_heavy_hitters(cluttered, counters):
    result_df = find_exact_duplicates(
        cluttered(EDGE_CASE_ROWS, DOCS_SCHEMA).repartition(3), counters
    )
    assert row_multiset(result_df.drop("digest")) == Counter(
        [
            (1, 5, 4, False),
            (5, 5, 4, True),
            (5, 5, 4, False),
            (None, 5, 4, False),
            (2, 3, 2, False),
            (3, 3, 2, True),
        ]
        + [(4, 4, 1, True), (6, 6, 1, True), (None, None, 1, True)]
    )


def test_long_texts_are_hashed_without_truncation(frame):
    prefix = "Word " * 1_000_000
    result_df = find_exact_duplicates(
        frame([(1, prefix + "a"), (2, prefix + "b"), (3, prefix + "A")], DOCS_SCHEMA)
    )
    digests = [
        hashlib.sha256((prefix.lower() + suffix).encode()).digest() for suffix in "aba"
    ]
    assert sorted(
        collect_rows(result_df.select("doc_id", "keep_id", "digest"))
    ) == list(zip([1, 2, 3], [3, 2, 3], digests))


@pytest.mark.parametrize("counters", [1, 3, 10_000])
def test_dedup_keeps_one_row_per_text_and_preserves_columns(
    cluttered, either_join, counters
):
    docs_df = cluttered(EDGE_CASE_ROWS, DOCS_SCHEMA)
    deduped_df = drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df.select("doc_id", "text")) == Counter(
        [(5, "sAME"), (3, ""), (4, "É"), (6, "é"), (None, "same ")]
    )


def test_dedup_does_not_shuffle_text(frame):
    docs_df = frame(
        [(doc_id, f"text {doc_id % 7}") for doc_id in range(50)], DOCS_SCHEMA
    )
    assert "Exchange hashpartitioning" not in executed_plan(
        drop_exact_duplicates(docs_df)
    )


def test_misra_gries_counts_are_within_error_bound():
    items = random.Random(1).choices(
        range(5_000), [1 / (rank + 1) for rank in range(5_000)], k=20_000
    )
    summary = misra_gries(
        (items[start : start + 500] for start in range(0, len(items), 500)), 40
    )
    assert len(summary) <= 40
    assert all(
        0 <= count - summary[item] <= len(items) / 41
        for item, count in Counter(items).items()
    )


def test_heavy_hitters_are_verified_across_partitions(spark):
    digests_df = spark.range(0, 3_000, numPartitions=7).selectExpr(
        "binary(CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN 'warm' ELSE string(id) END) AS digest",
        "id AS entry",
    )
    assert collect_rows(find_heavy_hitters(digests_df, 9)) == [(b"hot", 2_997, 1_000)]


def test_empty_input_returns_no_rows(frame):
    assert (
        find_exact_duplicates(frame([], DOCS_SCHEMA)).isEmpty()
        and drop_exact_duplicates(frame([], DOCS_SCHEMA)).isEmpty()
    )


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(sample, reports.load_report_sql("exact_duplicates"))
    assert_same_table(reports.exact_duplicates(spark, sample).toArrow(), expected)
