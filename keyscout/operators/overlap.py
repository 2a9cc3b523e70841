"""Exact value overlap between candidate foreign key columns and primary keys."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from keyscout.config import KEY_SUFFIXES
from keyscout.functions.names import is_key_like, alias_columns
from keyscout.functions.values import BLOCK_KEY, value_count
from keyscout.operators.joins import many_to_many_join, bloom_filter, skew_join
from keyscout.operators.records import (
    cells,
    key_like_cells,
    deduplicate_records,
    value_counts,
    value_sets,
)
from keyscout.schemas import COLUMN_KEY, NAME_KEY, PK_KEY, TABLE_KEY
from keyscout.session import run_concurrently
from keyscout.sources.scratch import materialize

KEY_NAMES = PK_KEY[1:]
PAIR_KEY = ["column_id", "key_id"]

# A column's equally rare blocks are hashed into this many slices, so that only a subset needs to be probed.
PROBE_SLICES = 16


def compare_name_matches(
    records: DataFrame, primary_keys: DataFrame, suffixes: Sequence[str] = KEY_SUFFIXES
) -> DataFrame:
    """Compare each landed key-like column with the same-named primary keys of other tables in its schema.

    Returns the value counts of both sides, their overlap, and the row count and cardinality of a join between them.
    The join is never executed: values are grouped by frequency, and the groups are intersected block by block.
    """
    candidate_cells = bloom_filter(
        cells(deduplicate_records(records, key_like_cells(suffixes))),
        primary_keys,
        NAME_KEY,
    )
    blocks = materialize(
        value_sets(value_counts(candidate_cells), [*COLUMN_KEY, "cell_count"])
    )
    pk_blocks = skew_join(
        blocks, primary_keys, COLUMN_KEY, "left_semi"
    ).withColumnsRenamed(
        {
            "table_name": "table_name_pk",
            "cell_count": "cell_count_pk",
            "members": "members_pk",
        }
    )

    def build_name_pairs() -> DataFrame:
        columns = materialize(
            blocks.groupBy(*COLUMN_KEY).agg(
                value_count().alias("fk_values"),
                expr("sum(bit_count(members) * cell_count) AS fk_cells"),
            )
        )
        keys = primary_keys.join(columns, COLUMN_KEY, "left").selectExpr(
            *NAME_KEY,
            "table_name AS table_name_pk",
            "coalesce(fk_values, 0) AS pk_values",
        )
        return many_to_many_join(columns, keys, NAME_KEY)

    pairs, matched_blocks = run_concurrently(
        records.sparkSession,
        build_name_pairs,
        lambda: many_to_many_join(blocks, pk_blocks, [*NAME_KEY, *BLOCK_KEY]),
    )
    pair_key = [*COLUMN_KEY, "table_name_pk"]
    overlap_stats = (
        matched_blocks.withColumn("shared", expr("bit_count(members & members_pk)"))
        .filter("table_name <> table_name_pk AND shared > 0")
        .groupBy(*pair_key)
        .agg(
            expr("sum(shared) AS shared_values"),
            expr("sum(shared * cell_count) AS shared_cells"),
            expr("sum(shared * cell_count * cell_count_pk) AS join_rows"),
            expr("max(cell_count) AS max_fk_repeats"),
            expr("max(cell_count_pk) AS max_pk_repeats"),
        )
    )
    pair_stats = (
        pairs.filter("table_name <> table_name_pk")
        .join(overlap_stats, pair_key, "left")
        .fillna(0)
    )
    return pair_stats.selectExpr(
        "*",
        "fk_cells - shared_cells AS orphan_cells",
        "try_divide(shared_values, fk_values) AS containment",
        "IF(shared_values = 0, 'none', "
        "concat(IF(max_fk_repeats > 1, 'N', '1'), ':', IF(max_pk_repeats > 1, 'N', '1'))) AS join_shape",
    )


def aggregate_verified_references(
    profile: DataFrame, blocks: DataFrame, min_containment: float
) -> DataFrame:
    """Return each profiled primary key with the number of same-named `columns` that pass the containment check.

    Also returns `mean_values`, the mean distinct count of those columns. A column fails only if both it and the key
    have values and the key contains less than `min_containment` of the column's values. `blocks` must be materialized
    value sets, and the profile must have one row per column.

    Name matches are never enumerated. Columns without values are aggregated per name, as are columns with identical
    value sets, identified by a 128-bit digest. Only groups that share a block of values are compared.
    """
    blocks = blocks.filter("members <> 0")
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), *BLOCK_KEY, "members")) for seed in range(2))
    )
    set_digests = blocks.groupBy(*COLUMN_KEY).agg(
        value_count().alias("size"), digest.alias("digest")
    )
    columns = materialize(
        profile.join(set_digests, COLUMN_KEY, "left").withColumn(
            "kind", struct("size", "digest")
        )
    )
    column_groups = materialize(
        columns.groupBy(*NAME_KEY, "kind").agg(
            F.min("table_name").alias("table_name"),
            expr("bool_or(is_pk = 1) AS has_key"),
            expr(
                "struct(count(*) AS n, sum(1D * distinct_values) AS sum, count(distinct_values) AS known) AS tally"
            ),
        )
    )
    group_blocks = materialize(skew_join(blocks, column_groups, COLUMN_KEY))
    pk_group_blocks = group_blocks.filter("has_key").selectExpr(
        *NAME_KEY, *BLOCK_KEY, "kind AS key_kind", "members AS held"
    )
    contained = (
        many_to_many_join(group_blocks, pk_group_blocks, [*NAME_KEY, *BLOCK_KEY])
        .filter(
            f"members & held <> 0 AND key_kind.size >= {min_containment}D * kind.size"
        )
        .groupBy(*NAME_KEY, "key_kind", "kind", "tally")
        .agg(value_count(expr("members & held")).alias("shared"))
        .filter(f"shared / kind.size >= {min_containment}D")
    )

    def build_totals_sql(condition: str = "true") -> str:
        sums = (
            f"coalesce(sum(IF({condition}, tally.{field}, 0)), 0) AS {field}"
            for field in ("n", "sum", "known")
        )
        return f"struct({', '.join(sums)})"

    group_totals = contained.groupBy(*NAME_KEY, col("key_kind").alias("kind")).agg(
        expr(f"{build_totals_sql()} AS contained")
    )
    name_totals = column_groups.groupBy(*NAME_KEY).agg(
        expr(f"{build_totals_sql()} AS named"),
        expr(f"{build_totals_sql('kind.size IS NULL')} AS valueless"),
    )
    keys = skew_join(
        skew_join(columns.filter("is_pk = 1"), name_totals, NAME_KEY),
        group_totals,
        [*NAME_KEY, "kind"],
        "left",
    )
    format_verified_total = (
        "IF(kind.size IS NULL, named.{0}, contained.{0} + valueless.{0})".format
    )
    return keys.selectExpr(
        *profile.columns,
        f"{format_verified_total('n')} AS columns",
        f"try_divide({format_verified_total('sum')}, {format_verified_total('known')}) AS mean_values",
    )


def single_column_primary_keys(primary_keys: DataFrame) -> DataFrame:
    """Return the primary keys that consist of a single column."""
    tables = primary_keys.groupBy(*TABLE_KEY).agg(
        F.min("column_name").alias("column_name"), count("*").alias("width")
    )
    return tables.filter("width = 1").drop("width")


def assign_column_ids(columns: DataFrame) -> DataFrame:
    """Assign each column a unique `column_id` and materialize the result.

    A large database has far more pairs than columns, so a pair is shuffled as two ids instead of seven names.
    """
    return materialize(
        columns.dropna(subset=COLUMN_KEY).withColumn(
            "column_id", monotonically_increasing_id()
        )
    )


def attach_pair_metadata(
    pairs: DataFrame, columns: DataFrame, *key_attributes: Column
) -> DataFrame:
    """Join id pairs to the key's names and `key_attributes`, and to all metadata of the referencing column.

    `columns` must have ids from `assign_column_ids`.
    """
    keys = columns.filter("is_key").select(
        *alias_columns(["column_id", *COLUMN_KEY[1:]], ["key_id", *KEY_NAMES]),
        *key_attributes,
    )
    return skew_join(
        skew_join(pairs, keys, ["key_id"]), columns.filter("refers"), ["column_id"]
    )


def shared_values(
    pairs: DataFrame, fk_blocks: DataFrame, pk_blocks: DataFrame
) -> DataFrame:
    """Count the values on each side and in the intersection, for materialized (column, key) pairs that share a block."""
    pair_blocks = many_to_many_join(
        fk_blocks.drop("database_name"), pairs, ["column_id"]
    )
    matched_blocks = skew_join(pair_blocks, pk_blocks, ["key_id", *BLOCK_KEY])
    return matched_blocks.groupBy(*PAIR_KEY).agg(
        F.max("values").alias("fk_values"),
        F.max("pk_values").alias("pk_values"),
        value_count(expr("members & members_pk")).alias("shared_values"),
    )


def key_value_sets(
    records: DataFrame, keys: DataFrame, suffixes: Sequence[str] = KEY_SUFFIXES
) -> DataFrame:
    """Build value sets in a single scan for all key-like columns and for `keys`, regardless of their names."""
    candidate_cells = bloom_filter(
        cells(records), keys, COLUMN_KEY, unless=is_key_like("column_name", suffixes)
    )
    return value_sets(candidate_cells.filter("cell_value IS NOT NULL"))


def split_fk_and_pk_blocks(
    value_blocks: DataFrame, columns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the foreign key (`refers`) and primary key (`is_key`) blocks, with each column's value count.

    `columns` must have ids from `assign_column_ids`.
    """
    roles = columns.select(*COLUMN_KEY, "column_id", "refers", "is_key")
    blocks = materialize(
        skew_join(value_blocks, roles, COLUMN_KEY).drop(*COLUMN_KEY[1:])
    )
    distinct_counts = blocks.groupBy("column_id").agg(value_count().alias("values"))
    with_counts = materialize(skew_join(blocks, distinct_counts, ["column_id"]))
    join_keys = ["database_name", *BLOCK_KEY]
    fk_cols = ["column_id", "members", "values"]
    pk_cols = alias_columns(fk_cols, ["key_id", "members_pk", "pk_values"])
    return with_counts.filter("refers").select(
        *join_keys, *fk_cols
    ), with_counts.filter("is_key").select(*join_keys, *pk_cols)


def containment_candidates(
    fk_blocks: DataFrame, pk_blocks: DataFrame, min_containment: Fraction
) -> DataFrame:
    """Return a superset of the (column, key) pairs within each database that meet `min_containment`.

    Uses prefix filtering: a qualifying key is missing at most `slack` of the column's values, so it must intersect
    any larger subset of them. Probing one such subset, drawn from the blocks that occur in the fewest keys, is
    therefore enough to find every qualifying key.
    """
    join_keys = ["database_name", *BLOCK_KEY]
    block_frequencies = pk_blocks.groupBy(*join_keys).agg(count("*").alias("holders"))
    ranked = skew_join(fk_blocks, block_frequencies, join_keys, "left").selectExpr(
        "column_id",
        *join_keys,
        "members",
        "`values`",
        f"`values` * {min_containment.denominator - min_containment.numerator} DIV {min_containment.denominator} AS slack",
        f"ceil(log2(1 + coalesce(holders, 0))) * {PROBE_SLICES} + pmod(hash(block, text), {PROBE_SLICES}) AS tier",
    )
    ranked = materialize(ranked)
    # The window runs over a column's tiers, of which there are at most 64 * PROBE_SLICES.
    cumulative_size = F.sum("size").over(
        Window.partitionBy("column_id").orderBy("tier")
    )
    probe_tiers = (
        ranked.groupBy("column_id", "tier", "slack")
        .agg(value_count().alias("size"))
        .withColumn("covered", cumulative_size)
        .filter("covered - size <= slack")
    )
    # Blocks that occur in no key count towards the prefix size, but cannot produce a match.
    matchable_blocks = ranked.filter(col("tier") >= PROBE_SLICES)
    probes = materialize(
        skew_join(matchable_blocks, probe_tiers, ["column_id", "tier"], "left_semi")
    )
    return (
        many_to_many_join(probes, pk_blocks, join_keys)
        .filter("pk_values >= `values` - slack AND members & members_pk <> 0")
        .filter("bit_count(members & ~members_pk) <= slack")
        .filter("column_id <> key_id")
        .select(*PAIR_KEY)
        .distinct()
    )


def inclusion_dependencies(
    records: DataFrame,
    primary_keys: DataFrame,
    min_containment: Fraction = Fraction(9, 10),
    min_values: int = 2,
    suffixes: Sequence[str] = KEY_SUFFIXES,
) -> DataFrame:
    """Pair each key-like column with the single-column primary keys in its database that contain its values.

    A key qualifies if it contains at least `min_containment` of the column's distinct values.
    """
    keys = single_column_primary_keys(primary_keys)
    value_blocks = materialize(key_value_sets(records, keys, suffixes))
    landed_columns = (
        value_blocks.select(*COLUMN_KEY)
        .distinct()
        .withColumn("refers", is_key_like("column_name", suffixes))
    )
    columns = assign_column_ids(
        landed_columns.join(keys.withColumn("is_key", lit(True)), COLUMN_KEY, "left")
    )
    fk_blocks, pk_blocks = split_fk_and_pk_blocks(value_blocks, columns)
    fk_blocks = fk_blocks.filter(col("values") >= min_values)
    overlap_stats = shared_values(
        materialize(containment_candidates(fk_blocks, pk_blocks, min_containment)),
        fk_blocks,
        pk_blocks,
    )
    contained = overlap_stats.filter(
        f"shared_values * {min_containment.denominator} >= fk_values * {min_containment.numerator}"
    )
    return attach_pair_metadata(contained, columns).select(
        *COLUMN_KEY, *KEY_NAMES, "fk_values", "pk_values", "shared_values"
    )
