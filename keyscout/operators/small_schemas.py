"""Compute lineage metrics for one small schema in memory, within a single task. `lineage` decides which schemas are small.

Tables are indexed in name order, and the adjacency list `targets[t]` holds the tables that table `t` references.
Each metric function returns result columns; those named `...table` or `table_name` hold table indices.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

AdjacencyList = list[list[int]]
MetricColumns = dict[str, Sequence]


def solve(
    figures_of: Callable[[AdjacencyList], MetricColumns],
    result: pa.Schema,
    key: tuple,
    profile: pa.Table,
) -> pa.Table:
    """Build a schema's reference graph from its profile, apply `figures_of`, and return the metrics as an Arrow table."""
    rows = list(
        zip(
            *(
                profile[name].to_pylist()
                for name in ("table_name", "column_name", "is_pk")
            )
        )
    )
    table_names = sorted({table for table, _, _ in rows})
    table_index = {name: index for index, name in enumerate(table_names)}
    tables_by_pk = defaultdict(set)
    targets = [set() for _ in table_names]
    for table, column, is_pk in rows:
        if is_pk == 1:
            tables_by_pk[column].add(table_index[table])
    for table, column, is_pk in rows:
        if is_pk == 0:
            targets[table_index[table]] |= tables_by_pk[column] - {table_index[table]}

    metrics = figures_of([sorted(tables) for tables in targets])
    num_rows = len(metrics["table_name"])
    columns = [pa.repeat(key_value, num_rows) for key_value in key]
    for name, values in metrics.items():
        columns.append(
            [table_names[table] for table in values]
            if name.endswith(("table", "table_name"))
            else values
        )
    return pa.table(columns, schema=result)


def _reverse_adjacency(targets: AdjacencyList) -> AdjacencyList:
    predecessors: AdjacencyList = [[] for _ in targets]
    for table, successors in enumerate(targets):
        for target in successors:
            predecessors[target].append(table)
    return predecessors


def _assign_component(
    start: int, neighbours: AdjacencyList, component_ids: list[int | None]
) -> list[int]:
    """Traverse unassigned tables from `start`, assign them to component `start`, and return the newly assigned tables."""
    if component_ids[start] is not None:
        return []
    component_ids[start], members = start, [start]
    for table in members:
        for neighbour in neighbours[table]:
            if component_ids[neighbour] is None:
                component_ids[neighbour] = start
                members.append(neighbour)
    return members


def groups(targets: AdjacencyList) -> MetricColumns:
    """Find the weakly connected components, each labelled with its first table in name order."""
    neighbours = [
        outgoing + incoming
        for outgoing, incoming in zip(targets, _reverse_adjacency(targets))
    ]
    tables = range(len(targets))
    component_ids = [None] * len(targets)
    for table in tables:
        _assign_component(table, neighbours, component_ids)
    sizes = Counter(component_ids)
    return {
        "table_name": tables,
        "group_table": component_ids,
        "group_size": [sizes[root] for root in component_ids],
    }


def dependents(targets: AdjacencyList) -> MetricColumns:
    """Find each table's transitive dependents and their hop counts by breadth-first search on the reversed graph."""
    predecessors = _reverse_adjacency(targets)
    metrics = {"table_name": [], "dependent_table": [], "hops": []}
    for start in range(len(targets)):
        visited, frontier, hops = {start}, {start}, 0
        while frontier := {
            dependent
            for table in frontier
            for dependent in predecessors[table]
            if dependent not in visited
        }:
            visited |= frontier
            hops += 1
            metrics["table_name"] += [start] * len(frontier)
            metrics["dependent_table"] += frontier
            metrics["hops"] += [hops] * len(frontier)
    return metrics


def _dfs_postorder(neighbours: AdjacencyList) -> list[int]:
    postorder = []
    visited = set()
    stack = [(None, iter(range(len(neighbours))))]
    while stack:
        next_table = next(
            (table for table in stack[-1][1] if table not in visited), None
        )
        if next_table is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_table)
            stack.append((next_table, iter(neighbours[next_table])))
    return postorder[:-1]


def load_order(targets: AdjacencyList) -> MetricColumns:
    """Group tables into load units (strongly connected components) and assign each unit a load level.

    Uses Kosaraju's algorithm, which visits each unit after all the units it references.
    """
    component_ids, units = [None] * len(targets), {}
    for start in reversed(_dfs_postorder(_reverse_adjacency(targets))):
        if members := _assign_component(start, targets, component_ids):
            dependencies = {
                component_ids[target] for table in members for target in targets[table]
            } - {start}
            units[start] = (
                min(members),
                len(members) > 1,
                max((units[unit][2] + 1 for unit in dependencies), default=0),
            )
    unit_tables, in_cycle, load_levels = zip(*(units[unit] for unit in component_ids))
    return {
        "table_name": range(len(targets)),
        "unit_table": unit_tables,
        "in_cycle": in_cycle,
        "load_level": load_levels,
    }


def importance(
    targets: AdjacencyList, base: float, damping: float, tolerance: float
) -> MetricColumns:
    """Compute PageRank-style importance by power iteration, stopping when no rank increment exceeds `tolerance`."""
    num_tables = len(targets)
    out_degree = np.array([len(tables) for tables in targets])
    src = np.repeat(np.arange(num_tables), out_degree)
    dst = np.array([target for tables in targets for target in tables], dtype=int)
    ranks = delta = np.full(num_tables, base)
    while delta.max() > tolerance:
        delta = damping * np.bincount(dst, delta[src] / out_degree[src], num_tables)
        ranks = ranks + delta
    in_degree = np.bincount(dst, minlength=num_tables)
    return {
        "table_name": range(num_tables),
        "referred_by": in_degree,
        "refers_to": out_degree,
        "importance": ranks,
    }
