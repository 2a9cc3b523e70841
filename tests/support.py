"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyscout.schemas import (
    INPUT_SCHEMAS,
    RELATIONSHIP_KEY,
    PAYLOAD_COLUMN,
    RELATIONSHIPS_SCHEMA,
)


def utc_day(offset_days: float) -> datetime:
    """Return the timestamp `offset_days` days after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset_days)


def feed(table, enabled=True, schema="sales", database="shop") -> tuple:
    """Build a registry row for a database table."""
    config = {"database_name": database, "schema_name": schema, "table_name": table}
    return "sqlserver", "extraction", json.dumps(config), enabled


def profile_row(
    table, column, is_pk=0, total=10, distinct=10, at=0, schema="sales", database="shop"
) -> tuple:
    """Build a profile row. Pass the metrics as strings for a staged profile row."""
    return database, schema, table, column, is_pk, total, distinct, utc_day(at)


def record(
    record_id, table, cells, at=0, created=0, schema="sales", database="shop"
) -> tuple:
    """Build a landed source record. `cells` is a dict, a list of (name, value) pairs or None."""
    pairs = list(cells.items()) if isinstance(cells, dict) else cells
    cell_structs = pairs and [
        pair and {"column_name": pair[0], "cell_value": pair[1]} for pair in pairs
    ]
    return (
        record_id,
        database,
        schema,
        table,
        cell_structs,
        None if created is None else utc_day(created),
        utc_day(at),
    )


def entry(
    table_fk, column_fk, table_pk, pk_name_id, payload="Name", **overrides
) -> tuple:
    """Build a curated relationship row, with both tables in shop.sales by default."""
    values = dict(
        zip(
            RELATIONSHIP_KEY,
            (
                "shop",
                "sales",
                table_fk,
                column_fk,
                "shop",
                "sales",
                table_pk,
                pk_name_id,
            ),
        )
    )
    values |= {PAYLOAD_COLUMN: payload, **overrides}
    return tuple(
        values.get(field.split()[0]) for field in RELATIONSHIPS_SCHEMA.split(", ")
    )


def write_rows(path: Path, rows, schema: str) -> None:
    """Write rows to a single Parquet file."""
    spark_schema = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        ),
        path,
    )


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(collect_rows(df))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        collect_rows(actual.sort_by(sort_keys)),
        collect_rows(expected.sort_by(sort_keys)),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_reports_concurrently(spark, reports: dict, data_dir: str) -> dict[str, Future]:
    """Run reports concurrently in separate Spark sessions and return their completed futures by name."""

    def run_report(report):
        session = spark.newSession()
        return report(session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_report, report) for name, report in reports.items()
        }
