"""Skew-resistant operators must match their standard equivalents and distribute hot keys across partitions."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from keyscout.operators import joins
from keyscout.operators.rows import repeat_rows, top_n_per_group, with_offsets
from keyscout.session import session_settings
from tests.support import row_multiset, executed_plan, collect_rows

# Make a few thousand rows behave like a table too large to broadcast or fit in a single partition.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and some have a null key."""
    return spark.range(0, 20_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0L, nullif(id % 200, 7)) AS key", "id"
    )


def largest_task_share(df) -> float:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_skew_join_splits_hot_key_between_aggregations(facts, as_if_large):
    counts_df = facts.groupBy("key").count()

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))

    baseline_df = sum_by_key(facts.join(counts_df, "key", "left"))
    skew_join_df = sum_by_key(joins.skew_join(facts, counts_df, ["key"], "left"))
    assert "skew=true" in executed_plan(
        skew_join_df
    ) and "skew=true" not in executed_plan(baseline_df)
    assert row_multiset(skew_join_df) == row_multiset(baseline_df)


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, facts, as_if_large, monkeypatch, max_bytes, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    lookup_df = spark.range(50).selectExpr("id AS key", "repeat('x', 9) AS name")
    joined_df = joins.lookup_join(facts, lookup_df, ["key"], "left")
    assert ("Exchange hashpartitioning" not in executed_plan(joined_df)) == is_broadcast
    assert row_multiset(joined_df) == row_multiset(facts.join(lookup_df, "key", "left"))


def test_large_lookup_join_balances_partitions_without_aqe(
    spark, facts, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = joins.lookup_join(
            facts.withColumn("notes", expr("map(1, 2)")),
            spark.range(50).toDF("key"),
            ["key"],
        )
        assert (
            largest_task_share(joined_df) < 0.25
            and joined_df.count() == facts.filter("key < 50").count()
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_distributes_hot_key_with_duplicate_rows(
    frame, monkeypatch, how
):
    monkeypatch.setattr(joins, "TILE_SIDE", 20)
    left_df = frame(
        [("hot", 1)] * 150 + [("cold", 2), ("alone", 3), (None, 4)], "key STRING, a INT"
    )
    right_df = frame(
        [("hot", n % 70) for n in range(100)] + [("cold", 2), ("spare", 3), (None, 4)],
        "key STRING, b INT",
    )
    joined_df = joins.many_to_many_join(left_df, right_df, ["key"], how)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key", how))
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("slots", [4, joins.SIEVE_SLOTS])
def test_bloom_filter_has_no_false_negatives(spark, facts, monkeypatch, slots):
    monkeypatch.setattr(joins, "SIEVE_SLOTS", slots)
    keys_df = spark.range(1, 4).toDF("key")
    candidate_rows = row_multiset(joins.bloom_filter(facts, keys_df, ["key"]))
    assert (
        candidate_rows >= row_multiset(facts.join(keys_df, "key", "left_semi"))
        and candidate_rows.total() < facts.count()
    )


def test_bloom_filter_has_low_false_positive_rate_at_five_keys_per_slot(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_SLOTS", 1_024)
    candidates_df, rejected_df = joins.split_by_bloom_filter(
        spark.range(105_000), spark.range(5_000), ["id"]
    )
    assert (
        5_000 <= candidates_df.count() < 6_500
        and candidates_df.count() + rejected_df.count() == 105_000
    )


def test_bloom_filter_keeps_exempt_rows(spark, facts):
    filtered_df = joins.bloom_filter(
        facts, spark.range(1, 2).toDF("key"), ["key"], unless=col("id") < 10
    )
    assert row_multiset(filtered_df) == row_multiset(facts.filter("key = 1 OR id < 10"))


def test_repeated_rows_are_indexed_and_distributed_across_partitions(frame):
    repeated_df = repeat_rows(
        frame([("a", 1000), ("b", 1), ("c", 0)], "name STRING, copies BIGINT"), chunk=30
    )
    assert sorted(collect_rows(repeated_df)) == [
        ("a", index) for index in range(1000)
    ] + [("b", 0)]
    assert largest_task_share(repeated_df) < 0.3


def test_offsets_accumulate_across_range_partitions(spark, as_if_large):
    offsets_df = with_offsets(
        spark.range(3000).repartition(5), [desc("id")], col("id") % 3
    )
    sorted_ids = range(2999, -1, -1)
    assert dict(collect_rows(offsets_df)) == dict(
        zip(sorted_ids, accumulate((row_id % 3 for row_id in sorted_ids), initial=0))
    )
    assert largest_task_share(offsets_df) < 0.6


def test_top_n_per_group_applies_partial_limit_before_shuffle(facts):
    top_df = top_n_per_group(facts, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in executed_plan(top_df)
    assert collect_rows(top_df.filter("key = 0").orderBy("place")) == [
        (0, 19_998, 1),
        (0, 19_996, 2),
    ]
