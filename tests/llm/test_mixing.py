"""Tests for source mixing. Documents outside the sample dataset are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest

from keyscout.llm import reports
from keyscout.llm.mixing import (
    MixRules,
    assign_copies,
    cyclic_weights,
    compute_document_stats,
    mix_documents,
    plan_mix,
)
from keyscout.llm.tables import read_table
from tests.support import row_multiset, executed_plan, collect_rows

DOCS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def test_report_meets_per_source_word_targets(spark, sample):
    rows = collect_rows(
        read_table(spark, sample, "documents").select("doc_id", "source", "text")
    )
    doc_sizes = {}
    source_sizes = Counter()
    sampled_words = Counter()
    for doc_id, source, text in rows:
        doc_sizes[doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", text))
        source_sizes[source] += doc_sizes[doc_id]
    targets = reference_targets(source_sizes)
    for doc_id, size, source_size, target, word_count, source, copies in collect_rows(
        reports.source_mix(spark, sample)
    ):
        assert (size, source_size, target) == (
            doc_sizes.pop(doc_id),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert word_count == copies * size and 0 <= copies <= 3
        sampled_words[source] += word_count
    assert not doc_sizes and sampled_words == pytest.approx(targets, rel=0.01)


@pytest.mark.parametrize("length_power", [0, 1])
def test_sampling_rates_are_exponential_in_size_and_satisfy_constraints(
    frame, length_power
):
    rows = [
        (doc_id, "hot" if doc_id % 3 else "ab"[doc_id % 2], "w " * (1 + doc_id % 37))
        for doc_id in range(900)
    ]
    weights_df = frame(
        [("hot", 1), ("a", 1), ("a", 3), ("b", 4), ("absent", 9)], WEIGHTS_SCHEMA
    )
    rules = MixRules(length_power=length_power)
    stats_df = compute_document_stats(frame(rows, DOCS_SCHEMA))
    mix_rows = assign_copies(
        stats_df, plan_mix(stats_df, weights_df, rules), rules
    ).collect()
    tilts = defaultdict(list)
    expected_words = Counter()
    total_words = sum(row.size for row in mix_rows)
    for row in mix_rows:
        expected_words[row.source] += row.rate * row.size
        tilts[row.source] += (
            [math.log(row.rate) / row.size**length_power] if row.rate < 3 else []
        )
        assert row.copies in (math.floor(row.rate), math.ceil(row.rate))
    assert expected_words == pytest.approx(
        {"hot": total_words / 9, "a": total_words * 4 / 9, "b": total_words * 4 / 9},
        rel=2e-4,
    )
    assert all(min(values) == pytest.approx(max(values)) for values in tilts.values())


def test_edge_case_mix_is_independent_of_partitioning(cluttered, either_join):
    rows = [
        (1, "B", None),
        (2, "B", " \n"),
        (3, "a", "one\xa0word"),
        (None, "é", "x y"),
        *[(5, "é", "x y z")] * 2,
    ]
    rows += [
        (6, None, "w " * 300_000),
        *((doc_id, None, "w " * doc_id) for doc_id in range(10, 60)),
    ]
    docs_df, mixes = cluttered(rows, DOCS_SCHEMA), []
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(5)):
        stats_df = compute_document_stats(partitioned_df)
        plan = plan_mix(stats_df, cyclic_weights(stats_df, (5, 2, 1)))
        mixes.append(
            row_multiset(
                assign_copies(stats_df, plan).select(
                    "doc_id", "size", "target", "copies"
                )
            )
        )
    assert mixes[0] == mixes[1]
    assert mixes[0] >= Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 1, 3, 3),
            (None, 2, 24, 3),
            *[(5, 3, 24, 3)] * 2,
        ]
    )

    mixed_df = mix_documents(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    assert row_multiset(mixed_df.select("doc_id")) == Counter(
        row[:1] for row in mixes[0].elements() for _ in range(row[3])
    )


def test_weights_are_assigned_to_sources_in_code_point_order(frame):
    stats_df = compute_document_stats(
        frame(
            [(1, source, "w") for source in (None, "é", "a", "B", "a", "")], DOCS_SCHEMA
        )
    )
    assert dict(collect_rows(cyclic_weights(stats_df, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_mix_excludes_unweighted_sources_without_python_udfs_or_text_shuffle(frame):
    docs_df = frame([(1, "a", "w w"), (2, "b", "w " * 50), (3, "c", "w")], DOCS_SCHEMA)
    mixed_df = mix_documents(
        docs_df,
        plan_mix(
            compute_document_stats(docs_df), frame([("a", 1), ("c", 0)], WEIGHTS_SCHEMA)
        ),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hashpartitioning", executed_plan(mixed_df)
    )
    assert collect_rows(mixed_df) == [(1, "a", "w w")] * 3


def test_empty_input_returns_no_rows(frame):
    stats_df = compute_document_stats(frame([], DOCS_SCHEMA))
    assert assign_copies(
        stats_df, plan_mix(stats_df, cyclic_weights(stats_df, (5, 2, 1)))
    ).isEmpty()
