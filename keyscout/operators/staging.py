"""Cast and validate staged measurements, splitting them into accepted and rejected rows before the merge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from keyscout.functions.parsing import whole_number
from keyscout.functions.times import timestamp_literal
from keyscout.operators.joins import skew_join
from keyscout.operators.registry import drop_incomplete
from keyscout.schemas import COLUMN_KEY, MEASURES, PROFILE_COLUMNS

MEASUREMENT_KEY = [*COLUMN_KEY, "load_ts"]


def _try_cast_count(measure: Column, dtype: str) -> Column:
    if dtype == "string":
        return whole_number(measure)
    return when(measure == measure.try_cast("bigint"), measure.try_cast("bigint"))


def conform_profile(df: DataFrame, load_ts: datetime | None = None) -> DataFrame:
    """Conform rows to the profile schema, casting invalid measures to null. If given, `load_ts` is set on every row."""
    dtypes = dict(df.dtypes)
    casts = {
        name: _try_cast_count(col(name), dtypes[name])
        for name in MEASURES
        if dtypes[name] != "bigint"
    }
    load_ts_override = {"load_ts": timestamp_literal(load_ts)} if load_ts else {}
    return df.withColumns(casts | load_ts_override).select(*PROFILE_COLUMNS)


def reconcile(measurements: DataFrame) -> DataFrame:
    """Deduplicate to one row per column and run, setting `contradicted` if the rows conflict or any was already flagged.

    The result can be reconciled again with additional rows, regardless of order or duplicates.
    """
    conflict_conditions = [
        f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in MEASURES
    ]
    return measurements.groupBy(*MEASUREMENT_KEY).agg(
        *(F.max(name).alias(name) for name in MEASURES),
        expr(
            f"coalesce(bool_or(contradicted) OR {' OR '.join(conflict_conditions)}, false) AS contradicted"
        ),
    )


def validate_staged(staged: DataFrame) -> DataFrame:
    """Drop staged measurements with an incomplete column key, then cast and reconcile the rest."""
    return reconcile(
        conform_profile(drop_incomplete(staged, COLUMN_KEY)).withColumn(
            "contradicted", lit(False)
        )
    )


def accepted_rows(reconciled: DataFrame) -> DataFrame:
    """Return the reconciled measurements that have no conflicts, as profile rows."""
    return reconciled.filter("NOT contradicted").select(*PROFILE_COLUMNS)


def rejected_rows(staged: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Return the staged measurements that cannot be merged, with their raw values and a rejection reason."""
    incomplete = staged.filter(" OR ".join(f"{name} IS NULL" for name in COLUMN_KEY))
    conflicting = skew_join(
        staged, reconciled.filter("contradicted"), MEASUREMENT_KEY, "left_semi"
    )
    return incomplete.withColumn("reason", lit("missing_name")).unionByName(
        conflicting.withColumn("reason", lit("contradicted"))
    )
