"""Graph algorithms implemented as iterative joins and aggregations over edge tables with `src` and `dst` columns.

Nodes may be of any orderable type. Each iteration is materialized in the shared scratch directory until it is no
longer needed, and collects only a few aggregates to the driver. All loops run to convergence with no depth limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from keyscout.operators.joins import skew_join
from keyscout.operators.rows import union_all
from keyscout.session import run_concurrently
from keyscout.sources.scratch import (
    delete_scratch_files,
    materialize,
    collect_aggregates,
    scratch_scope,
    spill,
)

# Path doubling runs only if the self-join yields at most MAX_GROWTH rows per original edge, plus GROWTH_FLOOR.
MAX_GROWTH = 4
GROWTH_FLOOR = 200_000
STEPS_BETWEEN_DOUBLINGS = 8
WALKS_BEFORE_SHORTCUTS = 1

# Flow that adds less than this fraction to a node's total is not propagated.
FLOW_TOLERANCE = 1e-12

# Number of hops a node searches for the representative to merge into.
MERGE_RADIUS = 4


@dataclass(frozen=True)
class PathRule:
    """SQL fragments to extend a `value` along an edge, combine values at a node, and detect updates to propagate."""

    extend: str
    combine: str
    is_news: str

    @property
    def allows_shortcuts(self) -> bool:
        """Whether the aggregation is idempotent, so counting a path twice does not change the result."""
        return self.combine in ("min", "max")


SHORTEST = PathRule("value + weight", "min", "known IS NULL OR arrived < known")
LONGEST = PathRule("value + weight", "max", "known IS NULL OR arrived > known")
FLOW = PathRule("value * weight", "sum", f"arrived > {FLOW_TOLERANCE} * value")


def _join_node_attribute(
    rows: DataFrame, end: str, nodes: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Look up `column` for the node referenced by the `end` column and add it as `<end>_<column>`."""
    return skew_join(
        rows,
        nodes.selectExpr(f"node AS {end}", f"{column} AS {end}_{column}"),
        [end],
        how,
    )


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized = spill(rows)
    return materialized, materialized.count()


def propagate(edges: DataFrame, seeds: DataFrame, rule: PathRule) -> DataFrame:
    """Propagate seeds (`node`, `label`, `value`) along all weighted walks and aggregate them per node and label.

    Invariant: the result is the settled values plus everything reachable from the frontier over the current edges.
    If the self-join fits the row budget, an iteration expands the frontier by one hop and applies path doubling, so a
    chain of n edges takes log n iterations. Otherwise, such as around a high-degree node, the frontier advances hop
    by hop and only the new frontier is written. Edges behind it are then pruned and doubling is retried. If it is
    still too expensive, a few long-range shortcuts are added once to avoid traversing long paths one hop at a time.
    LONGEST requires an acyclic graph, and FLOW requires every cycle to attenuate the flow.
    """
    with scratch_scope() as keep:
        edges, num_edges = _materialize_and_count(edges)
        row_budget = MAX_GROWTH * num_edges + GROWTH_FLOOR
        frontier, settled, finalized, num_traversals = _union_values([seeds]), [], [], 0
        while frontier is not None:
            intermediates = [edges, frontier]
            if (
                collect_aggregates(
                    _degrees(edges), pairs="sum(1D * inward * outward)"
                ).pairs
                or 0
            ) <= row_budget:
                frontier, edges = run_concurrently(
                    edges.sparkSession,
                    partial(spill, _arrivals(frontier, edges, [], rule)),
                    partial(_two_hop_edges, edges, rule),
                )
                if frontier.filter(rule.is_news).isEmpty():
                    frontier, settled = None, [*settled, frontier]
            else:
                if num_traversals == WALKS_BEFORE_SHORTCUTS and rule.allows_shortcuts:
                    edges = _add_shortcut_edges(edges, rule)
                    intermediates.append(edges)
                frontier, edges, settled = _advance_frontier(
                    frontier, edges, settled, finalized, rule
                )
                num_traversals += 1
            delete_scratch_files(*(df for df in intermediates if df not in settled))
        return keep(spill(_aggregate_values([*settled, *finalized], rule)))


def _advance_frontier(
    frontier: DataFrame,
    edges: DataFrame,
    settled: list[DataFrame],
    finalized: list[DataFrame],
    rule: PathRule,
) -> tuple[DataFrame | None, DataFrame, list[DataFrame]]:
    """Advance the frontier several hops. Return it (None if empty) with the remaining edges and active values.

    Values of nodes with no remaining incoming edges are appended to `finalized`, which later iterations do not read.
    """
    for _ in range(STEPS_BETWEEN_DOUBLINGS):
        updates = _arrivals(frontier, edges, settled, rule).filter(rule.is_news)
        settled = [*settled, frontier]
        frontier = spill(updates.selectExpr("node", "label", "arrived AS value"))
        if frontier.isEmpty():
            return None, edges, settled
    active_sources = (
        frontier.selectExpr("node AS src").union(edges.select("dst")).distinct()
    )
    edges = spill(skew_join(edges, active_sources, ["src"], "left_semi"))
    targets = edges.selectExpr("dst AS node", "true AS is_open").distinct()
    values = spill(
        skew_join(_aggregate_values(settled, rule), targets, ["node"], "left")
    )
    finalized.append(spill(values.filter("is_open IS NULL")))
    active_values = spill(values.filter("is_open"))
    delete_scratch_files(values, *settled)
    return frontier, edges, [active_values]


def _add_shortcut_edges(edges: DataFrame, rule: PathRule) -> DataFrame:
    """Add shortcut edges, generating at most one outgoing and one incoming shortcut for each node.

    Each shortcut represents a path whose length is a power of two chosen by hash, which makes the diameter of a chain
    roughly logarithmic (Kleinberg, 2000). The paths follow one edge per node, so doubling them adds no rows.
    """
    num_levels = _degrees(edges).count().bit_length()

    def build_shortcuts(end: str) -> DataFrame:
        sampled_edge = expr(
            "min_by(struct(src, dst, weight), xxhash64(src, dst)) AS edge"
        )
        paths = (
            edges.filter("src <> dst").groupBy(end).agg(sampled_edge).select("edge.*")
        )
        intermediates = []
        selected = []
        for level in range(num_levels):
            paths = _two_hop_edges(paths, rule)
            intermediates.append(paths)
            selected.append(
                paths.filter(f"pmod(xxhash64({end}), {num_levels}) = {level}")
            )
        result = spill(union_all([paths.limit(0), *selected]))
        delete_scratch_files(*intermediates)
        return result

    shortcuts = run_concurrently(
        edges.sparkSession,
        partial(build_shortcuts, "src"),
        partial(build_shortcuts, "dst"),
    )
    augmented_edges = spill(
        union_all([edges.select("src", "dst", "weight"), *shortcuts])
    )
    delete_scratch_files(*shortcuts)
    return augmented_edges


def _union_values(dfs: list[DataFrame]) -> DataFrame:
    return union_all([df.select("node", "label", "value") for df in dfs])


def _aggregate_values(dfs: list[DataFrame], rule: PathRule) -> DataFrame:
    return (
        _union_values(dfs)
        .groupBy("node", "label")
        .agg(expr(f"{rule.combine}(value) AS value"))
    )


def _arrivals(
    frontier: DataFrame, edges: DataFrame, settled: list[DataFrame], rule: PathRule
) -> DataFrame:
    """Propagate the frontier one hop and combine incoming (`arrived`) and existing (`known`) values into `value`."""
    messages = skew_join(
        frontier.selectExpr("node AS src", "label", "value"), edges, ["src"]
    )
    return (
        messages.selectExpr(
            "dst AS node", "label", f"{rule.extend} AS value", "true AS is_sent"
        )
        .unionByName(
            _union_values([*settled, frontier]).selectExpr("*", "false AS is_sent")
        )
        .groupBy("node", "label")
        .agg(
            expr(f"{rule.combine}(value) AS value"),
            expr(f"{rule.combine}(IF(is_sent, NULL, value)) AS known"),
            expr(f"{rule.combine}(IF(is_sent, value, NULL)) AS arrived"),
        )
    )


def _two_hop_edges(edges: DataFrame, rule: PathRule) -> DataFrame:
    """Self-join the edges to collapse two-hop paths into single edges."""
    first_hop = edges.selectExpr("src", "dst AS middle", "weight AS value")
    joined = skew_join(first_hop, edges.withColumnRenamed("src", "middle"), ["middle"])
    return spill(
        joined.groupBy("src", "dst").agg(
            expr(f"{rule.combine}({rule.extend}) AS weight")
        )
    )


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (is_dst, node)")
    return endpoints.groupBy("node").agg(
        expr("sum(is_dst) AS inward"), expr("sum(1 - is_dst) AS outward")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node connected to another, ignoring edge direction.

    Each iteration merges every node into the node with the smallest hash within a few hops. This randomized
    contraction shrinks any graph by a constant factor in expectation (Bögeholz, Brand and Todor, 2020), so the
    number of iterations is logarithmic in the graph size.
    """
    with scratch_scope() as keep:
        return keep(spill(_compute_components(edges)))


def _compute_components(edges: DataFrame) -> DataFrame:
    contractions = []
    for seed in count():
        undirected_edges = edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        edges, num_edges = _materialize_and_count(
            undirected_edges.filter("src <> dst").distinct()
        )
        if contractions and not num_edges:
            break
        messages = edges.selectExpr(
            "src AS node", f"struct(xxhash64({seed}, dst) AS rank, dst AS node) AS best"
        )
        messages = messages.withColumn(
            "best", expr(f"least(best, struct(xxhash64({seed}, node) AS rank, node))")
        )
        for _ in range(MERGE_RADIUS - 1):
            minima = messages.groupBy("node").agg(F.min("best").alias("best"))
            messages = _join_node_attribute(edges, "dst", minima, "best").selectExpr(
                "src AS node", "dst_best AS best"
            )
        leaders = spill(
            messages.groupBy("node").agg(expr("min(best).node AS component"))
        )
        contractions.append(leaders)
        edges = _join_node_attribute(
            _join_node_attribute(edges, "src", leaders, "component"),
            "dst",
            leaders,
            "component",
        )
        edges = edges.selectExpr("src_component AS src", "dst_component AS dst")

    components = contractions.pop()
    for leaders in reversed(contractions):
        resolved = _join_node_attribute(
            leaders.withColumnRenamed("component", "leader"),
            "leader",
            components,
            "component",
            "left",
        )
        components = resolved.selectExpr(
            "node", "coalesce(leader_component, leader) AS component"
        )
    return components


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) with one component per set of mutually reachable nodes.

    Nodes on no cycle are omitted or form singleton components. Each iteration ranks the nodes randomly and finds
    the minimum rank among each node's ancestors and among its descendants. If both ranks belong to the same node,
    the two nodes share a component. An edge whose endpoints differ in either rank is on no cycle and is dropped.
    """
    with scratch_scope() as keep:
        return keep(spill(_compute_sccs(edges)))


def _compute_sccs(edges: DataFrame) -> DataFrame:
    components = [edges.selectExpr("src AS node", "src AS component").limit(0)]
    for seed in count():
        edges, num_edges = _trim_sources_and_sinks(edges)
        if not num_edges:
            return union_all(components)
        # Sort first so that ranks are deterministic across task retries.
        permuted_nodes = (
            _degrees(edges)
            .select("node")
            .sortWithinPartitions(xxhash64(lit(seed), "node"), "node")
        )
        ranks = spill(permuted_nodes.withColumn("rank", monotonically_increasing_id()))

        # Run the forward and backward searches together on two disjoint copies of the graph.
        search_edges = edges.selectExpr(
            "stack(2, struct(src AS node, true AS ahead), struct(dst AS node, true AS ahead), "
            "struct(dst AS node, false AS ahead), struct(src AS node, false AS ahead)) AS (src, dst)",
            "0L AS weight",
        )
        seeds = ranks.selectExpr("*", "explode(array(true, false)) AS ahead")
        seeds = seeds.selectExpr(
            "struct(node, ahead) AS node", "0 AS label", "rank AS value"
        )
        colours = spill(
            propagate(search_edges, seeds, SHORTEST)
            .groupBy("node.node")
            .agg(
                expr(
                    "array(min(IF(node.ahead, value, NULL)), min(IF(node.ahead, NULL, value))) AS colour"
                )
            )
        )
        resolved = colours.filter("colour[0] = colour[1]").selectExpr(
            "node", "colour[0] AS rank"
        )
        components.append(
            skew_join(
                resolved, ranks.withColumnRenamed("node", "component"), ["rank"]
            ).drop("rank")
        )

        unresolved = colours.filter("colour[0] <> colour[1]")
        edges = _join_node_attribute(
            _join_node_attribute(edges, "src", unresolved, "colour"),
            "dst",
            unresolved,
            "colour",
        )
        edges = edges.filter("src_colour = dst_colour").select("src", "dst")


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove edges at source and sink nodes, repeating while an iteration removes more than 25% of the edges."""
    edges, num_edges = _materialize_and_count(edges)
    prev_num_edges = float("inf")
    while 0 < num_edges < 0.75 * prev_num_edges:
        internal_nodes = _degrees(edges).filter("inward > 0 AND outward > 0")
        for end in ("src", "dst"):
            edges = skew_join(
                edges, internal_nodes.selectExpr(f"node AS {end}"), [end], "left_semi"
            )
        prev_num_edges = num_edges
        edges, num_edges = _materialize_and_count(edges)
    return edges, num_edges


def resolve_hierarchy_roots(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Resolve the root of each row in a self-referencing table, where `parent` references the unique `key`.

    `chain_state` is 'rooted' if the chain's last row has no parent, 'dangling' if its parent doesn't exist, and 'ring'
    if the chain enters a cycle. `root_id` is the last row's key and `hops` its distance. Each iteration doubles the
    distance covered by unresolved rows (pointer jumping). Once an iteration resolves no rows, only cycles remain.
    """
    nodes = rows.select(col(key).alias("node"), col(parent).alias("target"))
    parent_exists = "target_is_root IS NOT NULL"
    paths = _join_node_attribute(
        nodes.filter("target IS NOT NULL"),
        "target",
        nodes.withColumn("is_root", isnull("target")),
        "is_root",
        "left",
    ).selectExpr(
        "node",
        f"IF({parent_exists}, target, node) AS target",
        f"IF({parent_exists}, 1L, 0L) AS hops",
        f"CASE WHEN NOT {parent_exists} THEN 'dangling' WHEN target_is_root THEN 'rooted' END AS state",
    )
    resolved = []
    # Checkpoints are faster to write; an occasional spill resets their size estimates.
    for materialize_fn in cycle([materialize, materialize, materialize, spill]):
        paths = materialize_fn(paths)
        counts = collect_aggregates(paths, walks="count(*)", finished="count(state)")
        all_paths = union_all([*resolved, paths])
        if counts.finished in (0, counts.walks):
            break
        resolved.append(paths.filter("state IS NOT NULL"))
        path_lookup = all_paths.selectExpr(
            "node", "struct(target, hops, state) AS walk"
        )
        paths = _join_node_attribute(
            paths.filter("state IS NULL"), "target", path_lookup, "walk"
        ).selectExpr(
            "node",
            "target_walk.target",
            "hops + target_walk.hops AS hops",
            "target_walk.state",
        )
    roots = nodes.filter("target IS NULL").selectExpr(
        "node", "node AS target", "0L AS hops", "'rooted' AS state"
    )
    return all_paths.unionByName(roots).select(
        col("node").alias(key),
        expr("coalesce(state, 'ring') AS chain_state"),
        expr("IF(state IS NULL, NULL, target) AS root_id"),
        expr("IF(state IS NULL, NULL, hops) AS hops"),
    )
