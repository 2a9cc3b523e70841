"""Find columns with similar value sets using MinHash LSH, avoiding an all-pairs comparison within each database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from keyscout.operators.estimates import materialize_sketches
from keyscout.operators.joins import many_to_many_join, skew_join
from keyscout.schemas import COLUMN_KEY

# Two columns are a candidate pair if all MinHash values match in at least one band. With these settings, the
# false negative rate at similarity 0.8 is about 1 in 4,500.
BANDS = 16
HASHES_PER_BAND = 4

# Theta sketches are exact up to 2^11 values. Beyond that, similarity estimates are accurate to about 0.01.
THETA_BITS = 11

PAIR_COLUMNS = [
    "database_name",
    "schema_a",
    "table_a",
    "column_a",
    "schema_b",
    "table_b",
    "column_b",
    "approx_similarity",
]


def similar_columns(
    cells: DataFrame, min_similarity: float = 0.7, min_distinct_values: int = 20
) -> DataFrame:
    """Return column pairs within a database whose estimated Jaccard similarity is at least `min_similarity`.

    A single pass aggregates each column into a MinHash signature for candidate generation and a theta sketch for
    similarity estimation. Raw values are never shuffled.
    """
    hashed = cells.filter("cell_value IS NOT NULL").select(
        *COLUMN_KEY, xxhash64("cell_value").alias("value")
    )
    minhash_exprs = [
        f"min(xxhash64({seed}, value))" for seed in range(BANDS * HASHES_PER_BAND)
    ]
    band_exprs = [
        f"xxhash64({band}, {', '.join(minhash_exprs[band::BANDS])})"
        for band in range(BANDS)
    ]
    column_sketches = materialize_sketches(
        hashed.groupBy("database_name", struct(*COLUMN_KEY[1:]).alias("column"))
        .agg(
            theta_sketch_agg("value", THETA_BITS).alias("sketch"),
            expr(f"array({', '.join(band_exprs)}) AS bands"),
        )
        .withColumn("size", theta_sketch_estimate("sketch"))
        .filter(col("size") >= min_distinct_values)
    )

    def select_join_side(side: str, *extra_exprs: str) -> DataFrame:
        return column_sketches.selectExpr(
            "database_name", f"`column` AS {side}", *extra_exprs
        )

    def explode_bands(side: str) -> DataFrame:
        return select_join_side(
            side,
            f"size AS size_{side}",
            f"bands AS bands_{side}",
            "posexplode(bands) AS (place, band)",
        )

    # Deduplicate by keeping each pair only in its first matching band, so duplicate pairs are never shuffled.
    candidates = (
        many_to_many_join(
            explode_bands("a"), explode_bands("b"), ["database_name", "place", "band"]
        )
        .filter(
            f"a < b AND least(size_a, size_b) >= {min_similarity} * greatest(size_a, size_b)"
        )
        .filter(
            " AND ".join(
                f"(place <= {band} OR bands_a[{band}] <> bands_b[{band}])"
                for band in range(BANDS)
            )
        )
        .select("database_name", "a", "b")
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            select_join_side(side, f"sketch AS sketch_{side}"),
            ["database_name", side],
        )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", THETA_BITS + 2)
    )
    scored_pairs = candidates.select(
        "database_name", "a.*", "b.*", least(intersection_size / union_size, lit(1.0))
    ).toDF(*PAIR_COLUMNS)
    return scored_pairs.filter(col("approx_similarity") >= min_similarity)
