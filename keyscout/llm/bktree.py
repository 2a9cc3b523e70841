"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, serialized to bytes for use in joins.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a search with radius r for
a probe at distance d from a node only needs to follow that node's edges d - r through d + r.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from keyscout.llm.batches import lengths_to_offsets, concat_ranges

# Nodes are stored in breadth-first order. Bit d - 1 of `edges` is set if there is a child at distance d. Children
# are stored contiguously starting at `first_child`, sorted by distance.
NODE_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("edges", "<u8"), ("first_child", "<u4")]
)
ALL_BITS = 2**64 - 1
EDGE_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)


def build_tree(fingerprints: Sequence[int]) -> bytes:
    """Build a serialized BK-tree from one or more distinct fingerprints, which may be signed."""
    subtrees = [sorted(fingerprint & ALL_BITS for fingerprint in fingerprints)]
    nodes = []
    for root, *descendants in subtrees:
        children = defaultdict(list)
        for descendant in descendants:
            children[(root ^ descendant).bit_count()].append(descendant)
        nodes.append(
            (root, sum(1 << distance - 1 for distance in children), len(subtrees))
        )
        subtrees.extend(children[distance] for distance in sorted(children))
    return np.array(nodes, NODE_DTYPE).tobytes()


def search_trees(
    trees: Sequence[bytes], probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each tree for the signed probe at the same index, using a vectorized breadth-first traversal.

    Returns two aligned arrays: probes, and the fingerprints in their trees within Hamming distance `radius`.
    """
    tree_ids: dict[bytes, int] = {}
    probe_tree_ids = np.array(
        [tree_ids.setdefault(tree, len(tree_ids)) for tree in trees], np.int64
    )
    nodes = np.frombuffer(b"".join(tree_ids), NODE_DTYPE)
    roots = lengths_to_offsets(
        np.array([len(tree) // NODE_DTYPE.itemsize for tree in tree_ids])
    )[probe_tree_ids]

    probe_idx = np.arange(len(probes))
    node_idx = roots
    matched_probe_idx = [probe_idx[:0]]
    matched_fingerprints = [nodes["fingerprint"][:0]]
    while len(node_idx):
        frontier = nodes[node_idx]
        distance = np.bitwise_count(
            frontier["fingerprint"] ^ probes.view(np.uint64)[probe_idx]
        ).astype(np.int64)
        matched_probe_idx.append(probe_idx[distance <= radius])
        matched_fingerprints.append(frontier["fingerprint"][distance <= radius])
        child_start, child_end = (
            np.bitwise_count(
                frontier["edges"] & EDGE_MASKS[np.clip(bound, 0, 64)]
            ).astype(np.int64)
            for bound in (distance - radius - 1, distance + radius)
        )
        node_idx = concat_ranges(
            roots[probe_idx] + frontier["first_child"] + child_start,
            child_end - child_start,
        )
        probe_idx = np.repeat(probe_idx, child_end - child_start)
    return probes[np.concatenate(matched_probe_idx)], np.concatenate(
        matched_fingerprints
    ).view(np.int64)
