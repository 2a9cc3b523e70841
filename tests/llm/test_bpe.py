"""Tests for byte-level BPE against tiktoken. Texts outside the sample dataset are synthetic."""

import hashlib
import random
import struct
import sys
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from keyscout.llm import reports
from keyscout.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_documents,
    read_ranks,
)
from keyscout.llm.merge_replay import replay_merges
from keyscout.llm.tables import read_table
from tests.support import row_multiset, executed_plan, collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir / reports.RANKS_FILE)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=100)
@given(st.lists(st.text("aaheé.!-0 \n\t'sl语😀", max_size=60), max_size=8))
def test_merging_repeated_and_overlapping_pairs_matches_tiktoken(
    vocabulary, expected_ids, texts
):
    assert_round_trip(vocabulary, expected_ids, texts)


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(
    vocabulary, expected_ids
):
    characters = (chr(code_point) for code_point in range(sys.maxunicode))
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert_round_trip(
        vocabulary, expected_ids, [f"a{char}'s  {char}1" for char in assigned]
    )


def test_merge_replay_encodes_all_tokens_and_random_concatenations(
    ranks, vocabulary, expected_ids
):
    assert replay_merges(list(ranks), vocabulary.merges)[0].tolist() == list(
        ranks.values()
    )
    rng = random.Random(2)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    assert_round_trip(
        vocabulary,
        expected_ids,
        ["".join(rng.choices(tokens, k=4)) for _ in range(20_000)],
    )


def test_edge_case_rows_round_trip(cluttered, vocabulary, expected_ids):
    rows = [(1, None), (2, ""), (None, "<|endoftext|>\x00"), (4, "x"), (4, "x")]
    rows += [(5, "a" * 20_001), (6, "Wé go " * 800_000)]
    encoded_df = encode_documents(cluttered(rows, DOCS_SCHEMA).coalesce(1), vocabulary)
    assert collect_rows(
        encoded_df.withColumn("decoded", decode_ids("token_ids", vocabulary))
    ) == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_rows(
        encode_documents(cluttered(rows[:2], DOCS_SCHEMA), vocabulary)
    ) == [(1, []), (2, [])]
    assert encode_documents(cluttered([], DOCS_SCHEMA), vocabulary).isEmpty()


def test_invalid_token_ids_decode_to_null(frame):
    ids_df = frame(
        [([104, 200],), ([],), (None,), ([104, None],), ([256],), ([-1],)],
        "ids ARRAY<INT>",
    ).coalesce(1)
    assert collect_rows(
        ids_df.select(decode_ids("ids", Vocabulary(BYTE_VOCABULARY)))
    ) == [(b"h\xc8",), (b"",), *[(None,)] * 4]


def test_encode_and_decode_returns_packed_ids_and_decoded_bytes(cluttered):
    assert collect_rows(
        encode_and_decode(
            cluttered([(None, "hé"), (2, None)], DOCS_SCHEMA),
            Vocabulary(BYTE_VOCABULARY),
        )
    ) == [
        (None, [104, 195, 169], b"h\0\0\0\xc3\0\0\0\xa9\0\0\0", "hé".encode()),
        (2, [], b"", b""),
    ]


def test_rejects_incomplete_or_misordered_vocabulary():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="not in merge order"):
        Vocabulary(BYTE_VOCABULARY | {b"abc": 256, b"ab": 257}).encode(
            pa.array(["abcd"])
        )


def test_encode_udf_is_evaluated_once_when_token_ids_are_reused(frame):
    vocabulary = Vocabulary(BYTE_VOCABULARY)
    decoded_df = encode_documents(frame([(1, "ab")], DOCS_SCHEMA), vocabulary).select(
        "*", decode_ids("token_ids", vocabulary)
    )
    assert (
        executed_plan(decoded_df.filter("size(token_ids) > 0")).count("by_piece(") == 1
    )


def test_report_matches_tiktoken(spark, sample, expected_ids):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, sample, "documents").select("doc_id", "text")
    ):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert row_multiset(reports.token_round_trip(spark, sample)) == Counter(expected)
