"""Name-based matching of profiled columns to primary keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from keyscout.functions.names import exact_name
from keyscout.operators.joins import many_to_many_join, bloom_filter, skew_join
from keyscout.schemas import COLUMN_KEY, NAME_KEY, SCHEMA_KEY

MATCH_KEY = ["_database", "_schema", "_name"]

# A key name must be longer than this to match as a suffix of another name, which rules out a bare `Id`.
BARE_KEY_LENGTH = 2


@dataclass(frozen=True)
class MatchRule:
    """The scope and name used to match a column to its key. `match_name` maps (table, column) to that name."""

    scope: Literal["schema", "database"] = "schema"
    match_name: Callable[[Column, Column], Column] = exact_name

    def __post_init__(self):
        if self.scope not in ("schema", "database"):
            raise ValueError(
                f"scope must be 'schema' or 'database', not {self.scope!r}"
            )

    def keyed(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Add the `MATCH_KEY` join columns, derived from the `COLUMN_KEY` columns with the given `suffix`."""
        database, schema, table, column = (col(name + suffix) for name in COLUMN_KEY)
        key_parts = (
            database,
            schema if self.scope == "schema" else lit(""),
            self.match_name(table, column),
        )
        return df.withColumns(dict(zip(MATCH_KEY, key_parts)))


def filter_by_key_role(profile: DataFrame, is_pk: int) -> DataFrame:
    """Return the primary key columns (`is_pk` = 1) or the other key columns (`is_pk` = 0)."""
    return profile.filter(col("is_pk") == is_pk)


def key_rows(profile: DataFrame) -> DataFrame:
    """Return the profile's primary key rows, with the suffix `_pk` on every column."""
    return filter_by_key_role(profile, 1).toDF(
        *(f"{name}_pk" for name in profile.columns)
    )


def match_keys(
    profile: DataFrame, rule: MatchRule = MatchRule(), keys: DataFrame | None = None
) -> DataFrame:
    """Left join profile rows to primary key rows by match name. Unmatched rows have null `_pk` columns.

    A key also matches itself, each column of a composite key counts as a key, and duplicate rows fan out.
    `keys` overrides the profile's own key rows, to match against a subset or to include extra columns.
    """
    keys = key_rows(profile) if keys is None else keys
    return many_to_many_join(
        rule.keyed(profile), rule.keyed(keys, "_pk"), MATCH_KEY, "left"
    ).drop(*MATCH_KEY)


def distinct_columns(profile: DataFrame) -> DataFrame:
    """Deduplicate to one row per profiled column, flagged as a primary key if any of its rows is."""
    return profile.groupBy(*COLUMN_KEY).agg(
        F.max(col("is_pk").eqNullSafe(1).cast("bigint")).alias("is_pk")
    )


def match_role_prefixed_keys(profile: DataFrame) -> DataFrame:
    """Match each non-key column with no exact match to a key by longest suffix, e.g. `OriginDepotId` to `DepotId`.

    Suffixes are looked up with an equi-join, which avoids comparing each column with every key in its schema.
    """
    keys = (
        filter_by_key_role(profile, 1)
        .groupBy(*SCHEMA_KEY, col("column_name").alias("ending"))
        .agg(F.min("table_name").alias("owner"))
    )
    suffixes = (
        filter_by_key_role(profile, 0)
        .select(*COLUMN_KEY)
        .distinct()
        .withColumn(
            "cut",
            expr(
                f"explode(sequence(0, greatest(length(column_name) - {BARE_KEY_LENGTH + 1}, 0)))"
            ),
        )
        .withColumn("ending", expr("substring(column_name, cut + 1)"))
    )
    join_keys = [*SCHEMA_KEY, "ending"]
    best_matches = (
        skew_join(
            bloom_filter(suffixes, keys, join_keys, unless=col("cut") == 0),
            keys,
            join_keys,
            "left",
        )
        .filter("cut = 0 OR owner IS NOT NULL")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.min(when(isnotnull("owner"), struct("cut", "ending", "owner"))).alias(
                "best"
            )
        )
    )
    return best_matches.filter("best IS NULL OR best.cut > 0").selectExpr(
        *COLUMN_KEY,
        "best.owner AS table_name_pk",
        "best.ending AS column_name_pk",
        "left(column_name, best.cut) AS role_prefix",
    )


def ambiguous_key_names(profile: DataFrame) -> DataFrame:
    """Find primary key names used by multiple tables in a schema, with the number of match rows they produce.

    The `likely_owner` is the table whose key has the most distinct values.
    """
    is_key = col("is_pk") == 1
    column_stats = profile.groupBy(*COLUMN_KEY).agg(
        count("*").alias("rows"),
        count_if(is_key).alias("key_rows"),
        F.max(when(is_key, col("distinct_values"))).alias("values"),
    )
    # Bitwise NOT reverses the sort order of the counts and, unlike negation, cannot overflow.
    owner_sort_key = struct(isnull("values"), bitwise_not("values"), "table_name")
    has_key_rows = col("key_rows") > 0
    name_stats = column_stats.groupBy(*NAME_KEY).agg(
        count_if(has_key_rows).alias("pk_tables"),
        count("*").alias("all_tables"),
        (F.sum("rows") * F.sum("key_rows")).alias("match_rows"),
        F.min(when(has_key_rows, owner_sort_key))["table_name"].alias("likely_owner"),
    )
    return name_stats.filter("pk_tables >= 2")
