"""Profile monitoring: data quality checks, catalog drift, count anomalies and growth forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    regr_intercept,
    when,
)

from keyscout.config import KEY_SUFFIXES, ScoringRules
from keyscout.functions.names import is_key_like
from keyscout.functions.scoring import size_class
from keyscout.functions.times import MICROS_PER_DAY, timestamp_literal, micros_between
from keyscout.operators.catalog import flag_primary_keys
from keyscout.operators.registry import distinct_databases, filter_databases
from keyscout.schemas import COLUMN_KEY, TABLE_KEY

# Maps each finding to the aggregate expression that counts a column's affected rows.
PROFILE_CHECKS = {
    "repeated_key": "IF(count(*) > 1, count(*), 0)",
    "bad_role": "count_if(is_pk IS NULL OR is_pk NOT IN (0, 1))",
    "no_row_count": "count_if(total_rows IS NULL)",
    "failed_count": "count_if(distinct_values IS NULL)",
    "no_values": "count_if(distinct_values = 0 AND total_rows > 0)",
    "distinct_above_total": "count_if(distinct_values > total_rows)",
}
MIN_FORECAST_POINTS = 3


def run_profile_checks(profile: DataFrame) -> DataFrame:
    """Return one row per column and finding that would distort its score, with the number of affected rows."""
    counts = profile.groupBy(*COLUMN_KEY).agg(
        *(expr(count_expr).alias(name) for name, count_expr in PROFILE_CHECKS.items())
    )
    return counts.unpivot(
        COLUMN_KEY, list(PROFILE_CHECKS), "finding", "affected_rows"
    ).filter("affected_rows > 0")


def detect_catalog_drift(
    profile: DataFrame,
    columns: DataFrame,
    primary_keys: DataFrame,
    suffixes: Sequence[str] = KEY_SUFFIXES,
) -> DataFrame:
    """Find columns in the profiled databases that were dropped, were never profiled or changed their key role."""
    stored = profile.groupBy(*COLUMN_KEY).agg(
        lit(True).alias("is_stored"),
        F.min("is_pk").alias("least_role"),
        F.max("is_pk").alias("greatest_role"),
    )
    in_scope = filter_databases(
        columns.select(*COLUMN_KEY), distinct_databases(profile)
    )
    current = flag_primary_keys(in_scope, primary_keys)
    drift_type = (
        when(isnull("is_pk"), "dropped")
        .when(isnull("is_stored") & is_key_like("column_name", suffixes), "unprofiled")
        .when(expr("least_role <> is_pk OR greatest_role <> is_pk"), "role_changed")
    )
    joined = stored.join(current, COLUMN_KEY, "full")
    classified = joined.select(
        *COLUMN_KEY, drift_type.alias("drift"), col("is_pk").alias("current_is_pk")
    )
    return classified.filter("drift IS NOT NULL")


def detect_count_anomalies(measurements: DataFrame) -> DataFrame:
    """Find row and distinct counts that at least doubled or halved since the column's previous valid measurement.

    `measurements` has one row per column and run, which bounds the window size.
    """
    values = measurements.unpivot(
        [*COLUMN_KEY, "load_ts"],
        ["total_rows", "distinct_values"],
        "measure_name",
        "new_value",
    ).filter("new_value >= 0")
    time_window = Window.partitionBy(*COLUMN_KEY, "measure_name").orderBy("load_ts")
    with_previous = values.select(
        *COLUMN_KEY,
        "measure_name",
        "load_ts",
        "new_value",
        lag("load_ts").over(time_window).alias("old_load_ts"),
        lag("new_value").over(time_window).alias("old_value"),
    )
    # Compare the difference with the smaller count, since doubling a very large count could overflow.
    return with_previous.filter(
        "new_value <> old_value AND abs(new_value - old_value) >= least(new_value, old_value)"
    )


def forecast_growth(
    measurements: DataFrame, horizon: datetime, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Forecast each table's row count and size class at `horizon` by linear regression on its measurements."""
    points = (
        measurements.filter("total_rows IS NOT NULL")
        .groupBy(*TABLE_KEY, "load_ts")
        .agg(F.max("total_rows").alias("rows"))
    )
    # Time is measured relative to the horizon, so the regression intercept is the forecast.
    days_from_horizon = (
        micros_between(timestamp_literal(horizon), "load_ts") / MICROS_PER_DAY
    )
    forecasts = points.groupBy(*TABLE_KEY).agg(
        count("*").alias("points"),
        max_by("rows", "load_ts").alias("last_rows"),
        greatest(regr_intercept("rows", days_from_horizon), lit(0.0)).alias(
            "forecast_rows"
        ),
    )
    return forecasts.filter(col("points") >= MIN_FORECAST_POINTS).withColumn(
        "forecast_size_class", size_class(F.round("forecast_rows"), rules)
    )
