"""Byte-level BPE encoding and decoding with a vocabulary in tiktoken's rank format.

Each task processes its partition in chunks. It pre-tokenizes a chunk into words, applies the merges once per
distinct word (see `merge_replay`), and assembles each text's token ids from the result. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from keyscout.llm.batches import (
    MAX_CHUNK_BYTES,
    lengths_to_offsets,
    null_to_empty,
    apply_arrow_udf,
    pieces,
    expand_codes,
)
from keyscout.llm.merge_replay import build_merge_table, replay_merges

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """Ranked tokens and a pre-tokenization pattern. Special token strings are encoded as ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.merges = build_merge_table(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Words already in the vocabulary skip the merge step."""
        pretokenize = regex.compile(self.pattern).findall
        words_by_text = [
            pa.array(pretokenize(text, concurrent=False), pa.binary())
            for text in texts.to_pylist()
        ]
        dict_array = (
            pa.chunked_array(words_by_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        words = dict_array.dictionary

        whole_word_ids = pc.index_in(words, self.tokens)
        ids, offsets = replay_merges(
            words.filter(whole_word_ids.is_null()).to_numpy(zero_copy_only=False),
            self.merges,
        )
        merged = pa.ListArray.from_arrays(offsets, ids)
        single_tokens = pa.ListArray.from_arrays(
            np.arange(len(words) - len(merged) + 1), whole_word_ids.drop_null()
        )
        word_order = np.argsort(
            whole_word_ids.is_valid().to_numpy(zero_copy_only=False), kind="stable"
        ).argsort()
        ids_by_word = pa.concat_arrays([merged, single_tokens]).take(word_order)

        ids, offsets = expand_codes(
            dict_array.indices.to_numpy(),
            lengths_to_offsets(list(map(len, words_by_text))),
            ids_by_word,
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Return null for a list that is null or contains a null or unknown id."""
        flat_ids = ids.values[ids.offsets[0].as_py() : ids.offsets[-1].as_py()]
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_in_range, flat_ids, None))
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens, mask=ids.is_null()),
            b"",
        )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode_text(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids, matching tiktoken's `encode_ordinary`. Null or empty text yields no ids."""
    return apply_arrow_udf(
        vocabulary.encode, make_valid_utf8(null_to_empty(text)), "ARRAY<INT>"
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to bytes, which may end mid-character. Return null if any id is null or unknown."""

    def decode(id_lists):
        lengths = np.diff(id_lists.offsets.to_numpy())
        return pa.concat_arrays(
            [
                vocabulary.decode(chunk)
                for chunk in pieces(id_lists, lengths, MAX_CHUNK_BYTES // 4)
            ]
        )

    return arrow_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows into (`doc_id`, `token_ids`) using `encode_text`."""
    return docs.select("doc_id", encode_text("text", vocabulary).alias("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the `encode_documents` columns plus `packed` (ids in token file format) and `decoded` (round-trip bytes).

    All steps run chunk by chunk in a single Python worker, which uses far less memory than running them separately.
    """

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(
                batch, pc.binary_length(batch["text"]).to_numpy(), MAX_CHUNK_BYTES
            ):
                ids = vocabulary.encode(chunk["text"])
                columns = {
                    "token_ids": ids,
                    "packed": _pack_ids(ids),
                    "decoded": vocabulary.decode(ids),
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts_df = docs.select(
        "doc_id", make_valid_utf8(null_to_empty("text")).alias("text")
    )
    schema = f"doc_id {texts_df.dtypes[0][1]}, token_ids ARRAY<INT>, packed BINARY, decoded BINARY"
    return texts_df.mapInArrow(round_trip_batches, schema)


def with_checksums(encoded_df: DataFrame) -> DataFrame:
    """Replace `encode_and_decode`'s binary columns with `n_tokens` and hex digests `ids_sha256`, `decoded_sha256`."""
    return encoded_df.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of ids as little-endian unsigned 32-bit integers."""
    flat_ids = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_numpy()
    return pa.array(
        [flat_ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )
