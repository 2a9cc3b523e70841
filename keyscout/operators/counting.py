"""Row counts and exact distinct counts for typed tables, using one scan per table and one shuffle for all columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import StructField

from keyscout.config import KEY_SUFFIXES
from keyscout.functions.names import key_like_names, quoted
from keyscout.functions.values import (
    block_key,
    block_bitmap,
    number_sql,
    text_sql,
    value_count,
)
from keyscout.operators.catalog import flag_primary_keys, union_catalogs
from keyscout.operators.rows import union_all
from keyscout.operators.staging import conform_profile
from keyscout.schemas import COLUMN_KEY, COLUMNS_SCHEMA
from keyscout.sources.faults import describe_fault, is_source_fault
from keyscout.sources.inputs import literal_rows
from keyscout.sources.scratch import materialize
from keyscout.sources.stored import SourceTable, list_primary_keys, prefetch_schemas

log = logging.getLogger(__name__)

COUNTS_SCHEMA = (
    f"{COLUMNS_SCHEMA}, total_rows BIGINT, distinct_values BIGINT, error_text STRING"
)

# Tables are counted in batches of this size to keep each query plan small, regardless of the number of tables.
TABLES_PER_PLAN = 64


class _CountRequest(NamedTuple):
    """Columns to count in one table. If `error` is set, their values are unreadable and only rows are counted."""

    table: SourceTable
    columns: Sequence[str]
    error: str | None = None


def value_at(
    rows: DataFrame, columns: Sequence[str], position: str, prefix: str = ""
) -> list[Column]:
    """Return `number` and `text` expressions for the entry of `columns` indexed by each row's `position` column."""
    fields = [rows.schema[name] for name in columns]
    number_cases = " ".join(
        f"WHEN {index} THEN {number_sql(field) or 'NULL'}"
        for index, field in enumerate(fields)
    )
    return [
        expr(f"CAST(CASE {position} {number_cases} END AS BIGINT) AS {prefix}number"),
        _text_at(fields, position).alias(f"{prefix}text"),
    ]


def _text_at(fields: Sequence[StructField], position: str) -> Column:
    cases = [
        f"WHEN {index} THEN {text_sql(field)}"
        for index, field in enumerate(fields)
        if not number_sql(field)
    ]
    return expr(
        f"CASE {position} {' '.join(cases)} END" if cases else "CAST(NULL AS STRING)"
    )


def stack_values(
    rows: DataFrame, columns: Sequence[str], slot_offset: int = 0
) -> DataFrame:
    """Unpivot `columns` into (`slot`, `number`, `text`) rows, where `slot` is the column index plus `slot_offset`."""
    fields = [rows.schema[name] for name in columns]
    number_exprs = ", ".join(
        number_sql(field) or "CAST(NULL AS BIGINT)" for field in fields
    )
    unpivoted_df = rows.select(
        "*", expr(f"posexplode(array({number_exprs})) AS (_position, _number)")
    )
    return unpivoted_df.select(
        expr(f"_position + {slot_offset} AS slot"),
        col("_number").alias("number"),
        _text_at(fields, "_position").alias("text"),
    )


def _count_in_spark(
    spark: SparkSession, requests: Sequence[_CountRequest]
) -> DataFrame:
    """Compute row and distinct counts for all requested columns in a single query plan."""
    slot_rows, unpivoted_dfs = [], []
    for table, columns, error in requests:
        slot_offset = len(slot_rows)
        df = (
            table.rows
            if error is None
            else table.rows.select(*(lit(0).alias(column) for column in columns))
        )
        unpivoted_dfs.append(stack_values(df, columns, slot_offset))
        slot_rows += [
            (slot, *table.address, column, error)
            for slot, column in enumerate(columns, slot_offset)
        ]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("slot", *block_key())
        .agg(block_bitmap(), F.count("*").alias("rows"))
        .groupBy("slot")
        .agg(F.sum("rows").alias("rows"), value_count().alias("values"))
    )
    slots_df = literal_rows(
        spark, slot_rows, f"slot INT, {COLUMNS_SCHEMA}, error_text STRING"
    )
    return slots_df.join(counts_df, "slot", "left").selectExpr(
        *COLUMN_KEY,
        "coalesce(rows, 0) AS total_rows",
        "IF(error_text IS NULL, coalesce(`values`, 0), NULL) AS distinct_values",
        "error_text",
    )


def _count_in_source(request: _CountRequest) -> DataFrame:
    """Push the counts down to the table's source and reshape its single result row to match `_count_in_spark`."""
    table, columns, error = request
    totals_df = table.count_in_source(columns if error is None else ())
    total_rows, *distinct_counts = (
        col(quoted(name)).cast("bigint") for name in totals_df.columns
    )
    count_structs = (
        struct(lit(name).alias("name"), count.alias("count"))
        for name, count in zip(
            columns, distinct_counts or [lit(None).cast("bigint")] * len(columns)
        )
    )
    counts_df = totals_df.select(
        total_rows.alias("rows"), inline(array(*count_structs))
    )
    return counts_df.select(
        *map(lit, table.address), "name", "rows", "count", lit(error).cast("string")
    ).toDF(*COLUMN_KEY, "total_rows", "distinct_values", "error_text")


def _dispatch_counts(
    spark: SparkSession, requests: Sequence[_CountRequest]
) -> DataFrame:
    pushdown_dfs = [
        _count_in_source(request)
        for request in requests
        if request.table.count_in_source
    ]
    spark_requests = [
        request for request in requests if not request.table.count_in_source
    ]
    return union_all(
        [*pushdown_dfs, _count_in_spark(spark, spark_requests)]
        if spark_requests
        else pushdown_dfs
    )


def _batch_requests(
    requests: Sequence[_CountRequest], size: int
) -> list[Sequence[_CountRequest]]:
    return [requests[start : start + size] for start in range(0, len(requests), size)]


def profile_tables(
    spark: SparkSession,
    tables: Sequence[SourceTable],
    load_ts: datetime,
    suffixes: Sequence[str] = KEY_SUFFIXES,
) -> DataFrame:
    """Profile every key-like column of the given typed tables. An unreadable table fails the job."""
    prefetch_schemas(spark, tables)
    requests = [
        _CountRequest(table, key_like_names(table.rows.columns, suffixes))
        for table in tables
    ]
    batches = _batch_requests(
        [request for request in requests if request.columns], TABLES_PER_PLAN
    )
    count_dfs = [_count_in_spark(spark, batch) for batch in batches]
    if len(count_dfs) > 1:
        count_dfs = [materialize(df) for df in count_dfs]
    flagged_df = flag_primary_keys(
        union_catalogs(spark, count_dfs, COUNTS_SCHEMA),
        list_primary_keys(spark, tables),
    )
    return conform_profile(flagged_df, load_ts)


def column_distinct_counts(
    spark: SparkSession,
    wanted: Iterable[tuple[SourceTable, str]],
    tables_at_once: int = TABLES_PER_PLAN,
) -> DataFrame:
    """Compute row and distinct counts for the requested columns, isolating missing or unreadable tables and columns.

    Each such source error is logged and produces null counts and an `error_text` for the affected columns only.
    Any other failure is raised, so an outage can never overwrite valid counts with nulls.
    """
    columns_by_table: dict[SourceTable, list[str]] = {}
    for table, column in dict.fromkeys(wanted):
        columns_by_table.setdefault(table, []).append(column)

    requests, count_dfs = [], []
    for table, columns in columns_by_table.items():
        try:
            existing_columns = [
                column for column in columns if column in table.rows.columns
            ]
        except Exception as error:
            if not is_source_fault(spark, error):
                raise
            count_dfs.append(
                _null_counts(
                    spark, _failed_request(table, columns, describe_fault(error))
                )
            )
            continue
        if existing_columns:
            requests.append(_CountRequest(table, existing_columns))
        if missing_columns := [
            column for column in columns if column not in existing_columns
        ]:
            requests.append(_failed_request(table, missing_columns, "no such column"))
    for batch in _batch_requests(requests, tables_at_once):
        count_dfs += _count_or_isolate(spark, batch)
    return union_catalogs(spark, count_dfs, COUNTS_SCHEMA)


def _count_or_isolate(
    spark: SparkSession, requests: Sequence[_CountRequest]
) -> list[DataFrame]:
    """Run the requests as one batch. On a read error, bisect and retry to isolate the failing table or column."""
    try:
        return [materialize(_dispatch_counts(spark, requests))]
    except Exception as error:
        if not is_source_fault(spark, error):
            raise
        table, columns, previous_error = requests[0]
        if len(requests) > 1:
            retry_batches = _split_in_half(requests)
        elif previous_error:
            return [_null_counts(spark, requests[0])]
        elif len(columns) > 1:
            retry_batches = [
                [_CountRequest(table, half)] for half in _split_in_half(columns)
            ]
        else:
            retry_batches = [[_failed_request(table, columns, describe_fault(error))]]
    return [df for batch in retry_batches for df in _count_or_isolate(spark, batch)]


def _split_in_half(items: Sequence) -> list[Sequence]:
    return [items[: len(items) // 2], items[len(items) // 2 :]]


def _failed_request(
    table: SourceTable, columns: Sequence[str], reason: str
) -> _CountRequest:
    for column in columns:
        log.error("Cannot count %s.%s: %s", table.name, column, reason)
    return _CountRequest(table, columns, reason)


def _null_counts(spark: SparkSession, request: _CountRequest) -> DataFrame:
    rows = (
        (*request.table.address, column, None, None, request.error)
        for column in request.columns
    )
    return literal_rows(spark, rows, COUNTS_SCHEMA)


def count_orphans(
    spark: SparkSession, references: Sequence[tuple[SourceTable, str, SourceTable]]
) -> DataFrame:
    """Count orphaned foreign keys and unreferenced primary keys for each (table, column, parent table) reference.

    Both sides are unioned and grouped by value instead of joined, so skewed keys are aggregated before the shuffle.
    Each parent table must have a single-column primary key in the same type family as the foreign key column.
    """
    unpivoted_dfs, check_rows = [], []
    for slot, (table, fk_column, parent_table) in enumerate(references):
        (pk_column,) = parent_table.primary_key
        unpivoted_dfs.append(
            stack_values(table.rows, [fk_column], slot).withColumn("is_key", lit(False))
        )
        unpivoted_dfs.append(
            stack_values(parent_table.rows, [pk_column], slot).withColumn(
                "is_key", lit(True)
            )
        )
        check_rows.append((slot, table.name, fk_column, parent_table.name))
    counts_df = (
        union_all(unpivoted_dfs)
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("slot", "number", "text")
        .agg(expr("count_if(NOT is_key) AS uses"), expr("bool_or(is_key) AS is_known"))
        .groupBy("slot")
        .agg(
            expr("sum(uses) AS filled_rows"),
            expr("sum(uses) FILTER (WHERE NOT is_known) AS orphan_rows"),
            expr("count_if(NOT is_known) AS orphan_values"),
            expr("count_if(uses = 0) AS unused_keys"),
        )
    )
    checks_df = literal_rows(
        spark,
        check_rows,
        "slot INT, table_name STRING, column_name STRING, table_name_pk STRING",
    )
    return checks_df.join(counts_df, "slot", "left").drop("slot").fillna(0)
