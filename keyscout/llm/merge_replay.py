"""Vectorized byte-pair encoding that replays a vocabulary's merges over a batch of words.

All words are stored in one doubly linked list of tokens. An inverted index maps each mergeable token pair, keyed by
the rank of the merged token, to the positions where it occurs. Merges are popped from the index in rank order and
applied at all their positions at once. Only the pairs to the left and right of those positions are reindexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from keyscout.llm.batches import lengths_to_offsets

# Sentinel for a word boundary or a position merged into its left neighbour. Pairs containing it never merge.
GAP = -1


class MergeTable(NamedTuple):
    """The token id of each byte, the sorted keys of all mergeable pairs, and the ranks of the merged tokens."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or GAP if the pair cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], GAP)


def build_merge_table(ranks: Mapping[bytes, int]) -> MergeTable:
    """Derive the merges from a vocabulary in which a token's id is its rank."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary needs a token for every byte, but has none for {missing[0]}"
        )
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    pairs, merge_ranks = zip(*sorted(merges), (np.iinfo(np.int64).max, GAP))
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]
    return MergeTable(
        np.array(byte_ids, np.int32),
        np.array(pairs, np.int64),
        np.array(merge_ranks, np.int32),
    )


def replay_merges(
    words: Sequence[bytes], table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `words` and return their concatenated token ids and the offsets of the word boundaries.

    Equivalent to repeatedly merging the lowest-ranked, leftmost pair of each word, provided that every merge ranks
    after the merges that produce its inputs. Raises ValueError if an out-of-order merge is encountered.
    """
    boundaries = lengths_to_offsets(
        np.fromiter(map(len, words), np.int64, len(words)) + 1
    )
    tokens = table.byte_ids[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
    tokens[boundaries] = GAP
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    index = _PairIndex(len(tokens))
    index.add(positions[:-1], table.rank_of(tokens[:-1], tokens[1:]))

    last_rank = GAP
    while index:
        rank, left = index.pop_lowest()
        if not len(left):
            continue
        if rank < last_rank:
            raise ValueError(
                f"the vocabulary is not in merge order: token {rank} is made from a later one"
            )
        last_rank = rank
        left = _select_non_overlapping_pairs(left, next_pos)
        right = next_pos[left]
        tokens[left], tokens[right], index.rank_at[right] = rank, GAP, GAP
        next_pos[left] = successors = next_pos[right]
        prev_pos[successors] = left
        # Skip predecessors that were just merged themselves, since they are already in `left`.
        predecessors = prev_pos[left]
        affected = np.concatenate([left, predecessors[tokens[predecessors] != rank]])
        index.add(affected, table.rank_of(tokens[affected], tokens[next_pos[affected]]))
    is_token = tokens != GAP
    return tokens[is_token], np.cumsum(is_token, dtype=np.int32)[boundaries]


class _PairIndex:
    """Inverted index from merge rank to pair positions. Entries made stale by a merge are dropped lazily on pop."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, GAP, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Record the rank of the pair that now starts at each position."""
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(ranks != np.concatenate([[GAP], ranks[:-1]])).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and return it with the sorted positions where its pair still occurs."""
        rank = heapq.heappop(self._ranks)
        positions = np.concatenate(self._positions.pop(rank))
        return rank, np.sort(positions[self.rank_at[positions] == rank])


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. `aaaa`), starting with the first."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate([[False], overlaps]), 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]
