"""Check lineage reports against a NumPy reference, using both in-task and join-based execution."""

import random
from pathlib import Path

import numpy as np
import pytest

from keyscout.operators import graph, lineage
from keyscout.schemas import PROFILE_SCHEMA
from tests.support import profile_row, collect_rows

# Size thresholds for in-task execution: IN_TASKS covers every schema, WITH_JOINS only the "tiny" schema.
IN_TASKS, WITH_JOINS = 10**6, 5


def make_linked_profiles(schema, edges):
    """Build profile rows with a uniquely named primary key per table and a foreign key per edge."""
    pk_rows = [
        profile_row(f"T{table}", f"K{table}", 1, schema=schema)
        for table in {n for edge in edges for n in edge}
    ]
    return pk_rows + [
        profile_row(f"T{src}", f"K{dst}", schema=schema) for src, dst in edges
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    random_rows = [
        profile_row(
            f"{rng.choice('Tt😀Ａ')}{rng.randrange(9)}",
            f"K{rng.randrange(22)}",
            rng.choice([0, 0, 1, 1, None]),
        )
        for _ in range(90)
    ]
    self_ref_rows = [
        profile_row("Self", "SelfId", is_pk, schema="tiny") for is_pk in (0, 1)
    ]
    cyclic_edges = [
        (0, 1),
        (1, 2),
        (2, 0),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 4),
        (5, 6),
        (7, 0),
        (7, 6),
        (3, 3),
    ]
    return (
        random_rows
        + random_rows[:9]
        + self_ref_rows
        + make_linked_profiles("rings", cyclic_edges)
        + make_linked_profiles("deep", [(n + 1, n) for n in range(20)])
    )


@pytest.fixture(scope="module")
def expected(rows):
    reports = {
        "table_groups": [],
        "table_dependents": [],
        "table_load_order": [],
        "table_importance": [],
    }
    for schema in {row[1] for row in rows}:
        schema_rows = [row for row in rows if row[1] == schema]
        names = sorted({row[2] for row in schema_rows})
        num_tables = len(names)
        adjacency = np.zeros((num_tables, num_tables))
        for src in schema_rows:
            for dst in schema_rows:
                if (src[4], dst[4]) == (0, 1) and src[3] == dst[3] and src[2] != dst[2]:
                    adjacency[names.index(src[2]), names.index(dst[2])] = 1
        hops, weakly_connected = shortest_path_lengths(adjacency), np.isfinite(
            shortest_path_lengths(adjacency + adjacency.T)
        )
        strongly_connected = np.isfinite(hops + hops.T)
        levels = np.zeros(num_tables)
        for _ in names:
            levels = ((np.isfinite(hops) & ~strongly_connected) * (levels + 1)).max(
                axis=1
            )
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        pagerank = np.linalg.solve(
            np.eye(num_tables) - 0.85 * transition.T, np.full(num_tables, 0.15)
        )
        for i, name in enumerate(names):
            table = ("shop", schema, name)
            reports["table_groups"].append(
                (*table, names[weakly_connected[i].argmax()], weakly_connected[i].sum())
            )
            reports["table_load_order"].append(
                (
                    *table,
                    names[strongly_connected[i].argmax()],
                    bool(strongly_connected[i].sum() > 1),
                    levels[i],
                )
            )
            reports["table_importance"].append(
                (*table, adjacency[:, i].sum(), adjacency[i].sum(), pagerank[i])
            )
            reports["table_dependents"] += [
                (*table, dependent, n)
                for dependent, n in zip(names, hops[:, i])
                if 0 < n < np.inf
            ]
    return reports


def shortest_path_lengths(adjacency):
    hops = np.where(adjacency > 0, 1, np.inf)
    np.fill_diagonal(hops, 0)
    for via in range(len(hops)):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
    return hops


@pytest.mark.parametrize("small", [IN_TASKS, WITH_JOINS])
@pytest.mark.parametrize(
    "name", ["table_groups", "table_dependents", "table_load_order", "table_importance"]
)
def test_lineage_matches_numpy_reference(frame, rows, expected, name, small):
    result = getattr(lineage, name)(frame(rows, PROFILE_SCHEMA), small)
    assert sorted(collect_rows(result)) == [
        pytest.approx(row, abs=1e-9) for row in sorted(expected[name])
    ]


@pytest.mark.parametrize(
    "rule, values",
    [
        (graph.SHORTEST, [1, 1.5, 1.5, 2, 2.5]),
        (graph.LONGEST, [1, 1.5, 2, 2.5, 3]),
        (graph.FLOW, [1, 0.5, 0.75, 0.375, 0.1875]),
    ],
)
def test_propagation_is_correct_with_edge_growth_disabled(
    frame, monkeypatch, rule, values
):
    monkeypatch.setattr(graph, "MAX_GROWTH", 0)
    monkeypatch.setattr(graph, "GROWTH_FLOOR", 1)
    edges = frame(
        [(src, dst, 0.5) for src, dst in [(0, 1), (1, 2), (0, 2), (2, 3), (3, 4)]],
        "src INT, dst INT, weight DOUBLE",
    )
    result = graph.propagate(
        edges, frame([(0, 0, 1.0)], "node INT, label INT, value DOUBLE"), rule
    )
    assert [value for _, _, value in sorted(collect_rows(result))] == values


def test_path_doubling_resumes_after_hub_and_deletes_intermediate_files(
    spark, frame, monkeypatch
):
    for setting, value in {
        "MAX_GROWTH": 1,
        "GROWTH_FLOOR": 0,
        "STEPS_BETWEEN_DOUBLINGS": 2,
    }.items():
        monkeypatch.setattr(graph, setting, value)
    calls, original_arrivals = [], graph._arrivals
    monkeypatch.setattr(
        graph, "_arrivals", lambda *args: calls.append(1) or original_arrivals(*args)
    )
    hub_edges = [(-spoke, 0) for spoke in range(1, 31)] + [
        (0, spoke) for spoke in range(1, 31)
    ]
    chain_edges = [(node, node + 1) for node in range(30, 90)]
    edges = frame(
        [(*edge, 1) for edge in hub_edges + chain_edges], "src INT, dst INT, weight INT"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("keyscout-*"))
    result = graph.propagate(
        edges, frame([(-1, 0, 0)], "node INT, label INT, value INT"), graph.SHORTEST
    )
    assert sorted(collect_rows(result)) == [
        (-1, 0, 0),
        (0, 0, 1),
        *((n, 0, max(2, n - 28)) for n in range(1, 91)),
    ]
    assert (
        len(calls) < 12
        and len(set(checkpoint_dir.glob("keyscout-*")) - dirs_before) == 1
    )


@pytest.mark.parametrize("rule, best", [(graph.SHORTEST, min), (graph.LONGEST, max)])
def test_shortcuts_limit_iterations_on_long_paths_without_doubling(
    spark, frame, monkeypatch, rule, best
):
    for setting, value in {
        "MAX_GROWTH": 0,
        "GROWTH_FLOOR": 1,
        "WALKS_BEFORE_SHORTCUTS": 0,
    }.items():
        monkeypatch.setattr(graph, setting, value)
    calls, original_arrivals = [], graph._arrivals
    monkeypatch.setattr(
        graph, "_arrivals", lambda *args: calls.append(1) or original_arrivals(*args)
    )
    edge_rows = sorted(
        [(n, n + 1, 1 + n % 3) for n in range(250)] + [(n, n + 2, 4) for n in (60, 190)]
    )
    distances = {0: 0}
    for src, dst, weight in edge_rows:
        distances[dst] = best(
            distances.get(dst, distances[src] + weight), distances[src] + weight
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("keyscout-*"))
    edges = frame(edge_rows, "src INT, dst INT, weight INT")
    seeds = frame([(0, 0, 0)], "node INT, label INT, value INT")
    assert {
        node: value
        for node, _, value in collect_rows(graph.propagate(edges, seeds, rule))
    } == distances
    assert (
        len(calls) < 40
        and len(set(checkpoint_dir.glob("keyscout-*")) - dirs_before) == 1
    )


def test_resolves_hierarchy_roots_at_any_depth(frame):
    rng = random.Random(5)
    parents = {n: n - 1 if n else None for n in range(70)}
    parents |= {100: 100, 101: 102, 102: 101, 103: 101, 110: 999, 111: 110}
    parents |= {n: rng.choice([None, 998, *range(200, 260)]) for n in range(200, 260)}

    def resolve_root(start):
        node, hops = start, 0
        while parents[node] in parents:
            node, hops = parents[node], hops + 1
            if hops > len(parents):
                return start, "ring", None, None
        return start, "rooted" if parents[node] is None else "dangling", node, hops

    result = graph.resolve_hierarchy_roots(
        frame(parents.items(), "id BIGINT, parent BIGINT"), "id", "parent"
    )
    assert sorted(collect_rows(result)) == [
        resolve_root(node) for node in sorted(parents)
    ]
