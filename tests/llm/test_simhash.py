"""Tests for SimHash near-deduplication against brute force. Texts outside the sample dataset are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from keyscout.llm import reports
from keyscout.llm.bktree import build_tree, search_trees
from keyscout.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    simhash,
)
from keyscout.llm.tables import read_table
from tests.support import row_multiset, collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    distinct = list(set(fingerprints))
    bits = np.array([fingerprint % 2**64 for fingerprint in distinct], np.uint64)
    neighbour_indices = (
        np.flatnonzero(np.bitwise_count(bits ^ query_bits) <= radius)
        for query_bits in bits
    )
    return [
        (fingerprint, distinct[index])
        for fingerprint, indices in zip(distinct, neighbour_indices)
        for index in indices
    ]


def propagate_min_labels(labels, edges):
    labels = dict(labels)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_fingerprints():
    """Return signed fingerprints: a dense cluster, a sparse cluster that causes shard skew, a chain, and noise."""
    rng = random.Random(7)
    dense = [rng.getrandbits(9) << 20 for _ in range(200)]
    sparse = [2**64 - 1 - rng.getrandbits(16) for _ in range(250)]
    chain = [0xABCDEF << 40 | 2 ** (2 * step) - 1 for step in range(15)]
    unsigned = {
        *dense,
        *sparse,
        *chain,
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(100)),
    }
    return np.array(sorted(unsigned), np.uint64).view(np.int64).tolist()


def test_fingerprints_match_reference_implementation(frame):
    long_text = " ".join(f"w{i % 9_973}" for i in range(150_000))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "a b c",
        "a b c d",
        "É\xa0x\x1fy z é",
        "a b a b a b a",
        long_text,
    ]
    actual = collect_rows(
        frame(list(enumerate(texts)), DOCS_SCHEMA).select(simhash("text"))
    )
    assert [fingerprint % 2**64 for (fingerprint,) in actual] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bktree_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints()[::2]
    probes, matches = search_trees(
        [build_tree(fingerprints)] * len(fingerprints), np.array(fingerprints), radius
    )
    assert sorted(zip(probes.tolist(), matches.tolist())) == sorted(
        find_pairs_within_radius(fingerprints, radius)
    )


def test_splitting_oversized_shards_preserves_connected_components(frame, either_join):
    fingerprints = make_clustered_fingerprints()
    edges = collect_rows(
        link_fingerprints(
            frame(zip(fingerprints), "fingerprint BIGINT"), 2, max_tree_size=8
        )
    )
    initial_labels = {node: node for node in fingerprints}
    expected_pairs = find_pairs_within_radius(fingerprints, 2)
    assert set(edges) and propagate_min_labels(
        initial_labels, edges
    ) == propagate_min_labels(initial_labels, expected_pairs)


def test_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {
        doc_id: plain_simhash(text) for doc_id, text in sorted(rows, reverse=True)
    }
    min_doc_ids = {fingerprint: doc_id for doc_id, fingerprint in fingerprints.items()}
    components = propagate_min_labels(
        min_doc_ids, find_pairs_within_radius(min_doc_ids, 2)
    )
    assert components != min_doc_ids
    expected = [
        (doc_id, f"{bits:016x}", components[bits])
        for doc_id, bits in fingerprints.items()
    ]
    result_df = reports.simhash_near_duplicates(spark, data_dir)
    assert row_multiset(result_df.select(*result_df.columns[:3])) == Counter(expected)


EDGE_CASE_ROWS = [
    (3, "a b c"),
    (3, "a b c"),
    (3, "A  b c"),
    (None, "a b c"),
    (9, None),
    (8, " "),
    (None, "x y z"),
    (3, "p q r"),
]


def test_edge_case_rows_keep_exactly_one_per_group(cluttered, either_join):
    result_df = find_near_duplicates(cluttered(EDGE_CASE_ROWS, DOCS_SCHEMA)).drop(
        "fingerprint"
    )
    assert row_multiset(result_df) == Counter(
        [
            (3, 3, 4, True),
            (3, 3, 4, False),
            (3, 3, 4, False),
            (None, 3, 4, False),
            (9, 8, 2, False),
            (8, 8, 2, True),
        ]
        + [(None, None, 1, True), (3, 3, 1, True)]
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(cluttered):
    docs_df = cluttered(EDGE_CASE_ROWS, DOCS_SCHEMA)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df.selectExpr("doc_id", "right(text, 1)")) == Counter(
        [(3, "c"), (8, " "), (None, "z"), (3, "r")]
    )


def test_empty_input_returns_no_rows(frame):
    assert find_near_duplicates(frame([], DOCS_SCHEMA)).isEmpty()
