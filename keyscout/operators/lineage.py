"""Table dependencies inferred from key column names.

A table references another table in its schema if one of its non-key columns has the same name as that table's primary
key. References never cross schemas, and nearly all schemas are small. Each schema within the size threshold is
processed in a single task after one shuffle. Larger schemas use the join-based algorithms in `graph`, which take
dozens of shuffles but have no size limit. Both paths return the same rows.

A name shared by many tables on both sides implies the product of the two counts in references. The distributed graphs
therefore use key names as intermediate nodes instead of enumerating references, and stay linear in the profile size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyscout.operators import small_schemas
from keyscout.operators.graph import (
    FLOW,
    FLOW_TOLERANCE,
    LONGEST,
    SHORTEST,
    connected_components,
    strongly_connected_components,
    propagate,
)
from keyscout.operators.joins import many_to_many_join, skew_join
from keyscout.schemas import COLUMN_KEY, NAME_KEY, SCHEMA_KEY, TABLE_KEY, TARGETS_SCHEMA
from keyscout.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(small_schemas)

# Maximum size of a small schema, in profile rows plus references. The dependents output can be quadratic in this size.
SMALL_SCHEMA_THRESHOLD = 50_000
SMALL_SCHEMA_DEPENDENTS_THRESHOLD = 5_000

# PageRank parameters: each table gets the base score and passes a damped share of its score to the tables it references.
BASE_IMPORTANCE = 0.15
DAMPING = 0.85

TABLE_NODE = "struct(database_name, schema_name, table_name AS name, true AS is_table)"
NAME_NODE = "struct(database_name, schema_name, column_name AS name, false AS is_table)"


def table_groups(
    profile: DataFrame, size_threshold: int = SMALL_SCHEMA_THRESHOLD
) -> DataFrame:
    """Return each table's subject area: its weakly connected component in the reference graph."""
    return _dispatch_by_schema_size(
        profile,
        size_threshold,
        small_schemas.groups,
        _distributed_table_groups,
        "group_table STRING, group_size BIGINT",
    )


def table_dependents(
    profile: DataFrame, size_threshold: int = SMALL_SCHEMA_DEPENDENTS_THRESHOLD
) -> DataFrame:
    """Return every other table that depends on each table, directly or transitively, with the minimum `hops`."""
    result_fields = "dependent_table STRING, hops INT"
    return _dispatch_by_schema_size(
        profile,
        size_threshold,
        small_schemas.dependents,
        _distributed_dependents,
        result_fields,
    )


def table_load_order(
    profile: DataFrame, size_threshold: int = SMALL_SCHEMA_THRESHOLD
) -> DataFrame:
    """Return each table's load unit (strongly connected component) and level (0 if the unit references no other)."""
    result_fields = "unit_table STRING, in_cycle BOOLEAN, load_level INT"
    return _dispatch_by_schema_size(
        profile,
        size_threshold,
        small_schemas.load_order,
        _distributed_load_order,
        result_fields,
    )


def table_importance(
    profile: DataFrame, size_threshold: int = SMALL_SCHEMA_THRESHOLD
) -> DataFrame:
    """Return each table's unnormalized PageRank, in-degree and out-degree in the reference graph."""
    local_solver = partial(
        small_schemas.importance,
        base=BASE_IMPORTANCE,
        damping=DAMPING,
        tolerance=FLOW_TOLERANCE,
    )
    result_fields = "referred_by BIGINT, refers_to BIGINT, importance DOUBLE"
    return _dispatch_by_schema_size(
        profile, size_threshold, local_solver, _distributed_importance, result_fields
    )


def _dispatch_by_schema_size(
    profile: DataFrame,
    size_threshold: int,
    local_solver: Callable,
    distributed_solver: Callable[[DataFrame], DataFrame],
    result_fields: str,
) -> DataFrame:
    """Run `local_solver` on each schema up to `size_threshold`, and `distributed_solver` on all the others together."""
    profile = profile.select(*COLUMN_KEY, "is_pk")
    large_schemas = materialize(
        profile.groupBy(*NAME_KEY)
        .agg(expr("count(*) + 1D * count_if(is_pk = 0) * count_if(is_pk = 1) AS size"))
        .groupBy(*SCHEMA_KEY)
        .agg(F.sum("size").alias("size"))
        .where(col("size") > size_threshold)
    )
    result_schema = StructType.fromDDL(f"{TARGETS_SCHEMA}, {result_fields}")
    solve = partial(small_schemas.solve, local_solver, to_arrow_schema(result_schema))

    def solve_per_schema(df: DataFrame) -> DataFrame:
        return df.groupBy(*SCHEMA_KEY).applyInArrow(
            lambda key, group: solve(key, group), result_schema
        )

    if large_schemas.isEmpty():
        return solve_per_schema(profile)
    return solve_per_schema(
        skew_join(profile, large_schemas, SCHEMA_KEY, "left_anti")
    ).unionByName(
        distributed_solver(skew_join(profile, large_schemas, SCHEMA_KEY, "left_semi"))
    )


def _table_nodes(profile: DataFrame) -> DataFrame:
    """Return every profiled table, with its graph node in `owner`."""
    return profile.select(*TABLE_KEY).distinct().withColumn("owner", expr(TABLE_NODE))


def _links(profile: DataFrame) -> DataFrame:
    """Return (`owner` table, key `name`, `is_key`) for names used both as a primary key and as a reference."""
    columns = profile.where("is_pk IN (0, 1)").selectExpr(
        f"{TABLE_NODE} AS owner", f"{NAME_NODE} AS name", "is_pk = 1 AS is_key"
    )
    linking_names = (
        columns.groupBy("name")
        .agg(expr("min(is_key) <> max(is_key) AS links"))
        .where("links")
    )
    return materialize(
        skew_join(columns, linking_names, ["name"], "left_semi").distinct()
    )


def _distributed_table_groups(profile: DataFrame) -> DataFrame:
    components = connected_components(
        _links(profile).selectExpr("owner AS src", "name AS dst")
    )
    tables = materialize(
        _table_nodes(profile)
        .join(components.withColumnRenamed("node", "owner"), "owner", "left")
        .selectExpr(*TABLE_KEY, "coalesce(component, owner) AS component")
    )
    groups = tables.groupBy("component").agg(
        F.min("table_name").alias("group_table"), count("*").alias("group_size")
    )
    return skew_join(tables, groups, ["component"]).drop("component")


def _distributed_dependents(profile: DataFrame) -> DataFrame:
    links = _links(profile)
    keys = links.where("is_key")
    references = links.where("NOT is_key")
    # A change to the table that owns a key name propagates to the keys of all tables that reference that name.
    table_keys = keys.selectExpr("owner", "name AS dst")
    key_dependencies = skew_join(
        references.selectExpr("owner", "name AS src"), table_keys, ["owner"]
    )
    edges = (
        key_dependencies.where("src <> dst")
        .selectExpr("src", "dst", "1 AS weight")
        .distinct()
    )
    distances = propagate(
        edges,
        keys.selectExpr("name AS node", "owner.name AS label", "1 AS value"),
        SHORTEST,
    )
    return (
        many_to_many_join(
            references.selectExpr("name AS node", "owner.name AS dependent_table"),
            distances,
            ["node"],
        )
        .where("dependent_table <> label")
        .groupBy(
            *(f"node.{name}" for name in SCHEMA_KEY),
            col("label").alias("table_name"),
            "dependent_table",
        )
        .agg(F.min("value").alias("hops"))
    )


def _distributed_load_order(profile: DataFrame) -> DataFrame:
    edges = _links(profile).selectExpr(
        "IF(is_key, owner, name) AS src", "IF(is_key, name, owner) AS dst"
    )
    components = strongly_connected_components(edges)

    def map_to_component(df: DataFrame, column: str) -> DataFrame:
        joined = skew_join(
            df, components.withColumnRenamed("node", column), [column], "left"
        )
        return joined.withColumn(column, coalesce("component", column)).drop(
            "component"
        )

    tables = materialize(
        map_to_component(_table_nodes(profile), "owner").withColumnRenamed(
            "owner", "node"
        )
    )
    units = tables.groupBy("node").agg(
        F.min("table_name").alias("unit_table"), expr("count(*) > 1 AS in_cycle")
    )
    # An edge into a load unit adds a level; an edge into a standalone key name node does not.
    condensed_edges = (
        map_to_component(map_to_component(edges, "src"), "dst")
        .where("src <> dst")
        .distinct()
    )
    weighted_edges = skew_join(
        condensed_edges, units.selectExpr("node AS dst", "1 AS weight"), ["dst"], "left"
    ).fillna(0, ["weight"])
    levels = propagate(
        weighted_edges, units.selectExpr("node", "0 AS label", "0 AS value"), LONGEST
    )
    return skew_join(tables, units.join(levels, "node"), ["node"]).selectExpr(
        *TABLE_KEY, "unit_table", "in_cycle", "value AS load_level"
    )


def _distributed_importance(profile: DataFrame) -> DataFrame:
    """Compute PageRank from the inflow per `hub`: a group of tables with the same key names, hence the same referrers."""
    links = _links(profile)
    hub_members = materialize(
        links.where("is_key")
        .groupBy("owner")
        .agg(sort_array(collect_list("name")).alias("hub"))
    )
    hubs = (
        hub_members.groupBy("hub")
        .agg(count("*").alias("size"))
        .selectExpr("*", "explode(hub) AS name")
    )
    hub_references = many_to_many_join(links.where("NOT is_key"), hubs, ["name"])
    hub_references = materialize(
        hub_references.select("owner", "hub", "size").distinct()
    )

    # Exclude self-references when a table references its own hub: `own` removes the table from the counts, and
    # `kept` cancels the share of its score that it would pass to itself.
    out_degrees = (
        skew_join(
            hub_references,
            hub_members.withColumnRenamed("hub", "own_hub"),
            ["owner"],
            "left",
        )
        .groupBy("owner")
        .agg(
            expr("count_if(hub = own_hub) AS own"),
            expr("sum(size) - count_if(hub = own_hub) AS refers_to"),
        )
    )
    tables = materialize(
        _table_nodes(profile)
        .join(hub_members, "owner", "left")
        .join(out_degrees, "owner", "left")
        .fillna(0, ["own", "refers_to"])
        .withColumn(
            "kept",
            expr(f"1 / (1 + coalesce(try_divide({DAMPING}D * own, refers_to), 0))"),
        )
    )
    shares = skew_join(
        hub_references.selectExpr("owner", "hub AS dst"),
        tables.where("refers_to > 0"),
        ["owner"],
    ).selectExpr("hub AS src", "dst", "kept / refers_to AS share")
    shares = materialize(
        shares.groupBy("src", "dst").agg(F.sum("share").alias("share"))
    )
    seeds = shares.groupBy(col("dst").alias("node")).agg(
        lit(0).alias("label"), (BASE_IMPORTANCE * F.sum("share")).alias("value")
    )
    edges = shares.where("src IS NOT NULL").selectExpr(
        "src", "dst", f"{DAMPING}D * share AS weight"
    )
    inflow = propagate(edges, seeds, FLOW).selectExpr("node AS hub", "value AS inflow")

    inbound_stats = (
        hub_references.groupBy("hub")
        .agg(count("*").alias("referrers"))
        .join(inflow, "hub", "left")
    )
    return skew_join(tables, inbound_stats, ["hub"], "left").selectExpr(
        *TABLE_KEY,
        "coalesce(referrers, 0) - own AS referred_by",
        "refers_to",
        f"kept * ({BASE_IMPORTANCE}D + {DAMPING}D * coalesce(inflow, 0)) AS importance",
    )
