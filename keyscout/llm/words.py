"""Tokenization of text batches into lowercased, dictionary-encoded tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from keyscout.llm.batches import expand_codes

# Up to 40 letters and combining marks. Longer sequences, as in scripts without spaces, are split into several words.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,39}"


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text i consists of the `vocabulary` entries at `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def tokenize(texts: pa.Array, pattern: str = WORD_PATTERN) -> Tokens:
    """Tokenize each lowercased text into matches of `pattern`, which must not span whitespace.

    Arrow splits on whitespace first, so the regex runs only once per distinct chunk.
    """
    split = pc.ascii_split_whitespace(texts)
    chunks = split.flatten().dictionary_encode()
    findall = regex.compile(pattern).findall
    unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    matches = pa.array(
        [findall(chunk.lower(), concurrent=False) for chunk in unique_chunks],
        pa.list_(pa.string()),
    )
    tokens = matches.flatten().dictionary_encode()
    codes_by_chunk = pa.ListArray.from_arrays(matches.offsets, tokens.indices)
    return Tokens(
        tokens.dictionary,
        *expand_codes(
            chunks.indices.to_numpy(), split.offsets.to_numpy(), codes_by_chunk
        ),
    )
