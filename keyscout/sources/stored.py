"""Typed source tables, with column metadata derived from their schemas."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from keyscout.schemas import COLUMNS_SCHEMA
from keyscout.session import run_concurrently
from keyscout.sources.inputs import input_path, literal_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table to profile, with its qualified name, loader function and declared primary key.

    Sources provide `count_in_source` to push counting down. Given a list of columns, it returns one row with the
    row count followed by each column's distinct count.
    """

    name: str
    open: Callable[[], DataFrame]
    primary_key: Sequence[str] = ()
    database: str = "stored"
    schema: str = "main"
    count_in_source: Callable[[Sequence[str]], DataFrame] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The table's DataFrame, created on first access and then reused."""
        return self.open()

    @property
    def address(self) -> tuple[str, str, str]:
        """The fully qualified name as (database, schema, table)."""
        return self.database, self.schema, self.name


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(input_path(data_dir, name))


def folder_tables(
    spark: SparkSession, data_dir: str, primary_keys: Mapping[str, Sequence[str]]
) -> list[SourceTable]:
    """Return the Parquet tables named in `primary_keys`. Parquet has no key metadata, so the caller supplies it."""
    return [
        SourceTable(name, partial(read_stored, spark, data_dir, name), key)
        for name, key in primary_keys.items()
    ]


def catalog_tables(
    spark: SparkSession, schema: str, primary_keys: Mapping[str, Sequence[str]]
) -> list[SourceTable]:
    """Return the tables and views in a schema of the session catalog, with the caller's declared primary keys."""
    return [
        SourceTable(
            table.name,
            partial(spark.read.table, f"{schema}.`{table.name}`"),
            primary_keys.get(table.name, ()),
            table.catalog,
            table.database,
        )
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    ]


def prefetch_schemas(spark: SparkSession, tables: Sequence[SourceTable]) -> None:
    """Fetch the tables' schemas concurrently."""
    run_concurrently(spark, *(partial(getattr, table, "rows") for table in tables))


def list_columns(spark: SparkSession, tables: Sequence[SourceTable]) -> DataFrame:
    """Return one row per top-level column, with its ordinal position and data type. No data is scanned."""
    prefetch_schemas(spark, tables)
    columns = (
        (*table.address, field.name, ordinal, field.dataType.simpleString().lower())
        for table in tables
        for ordinal, field in enumerate(table.rows.schema, start=1)
    )
    return literal_rows(
        spark, columns, f"{COLUMNS_SCHEMA}, ordinal INT, data_type STRING"
    )


def list_primary_keys(spark: SparkSession, tables: Sequence[SourceTable]) -> DataFrame:
    """Return one row per declared primary key column. Columns missing from their table are logged and skipped."""
    key_columns = []
    for table in tables:
        for column in dict.fromkeys(table.primary_key):
            if column in table.rows.columns:
                key_columns.append((*table.address, column))
            else:
                log.warning(
                    "Table %s lacks its declared key column %s.", table.name, column
                )
    return literal_rows(spark, key_columns, COLUMNS_SCHEMA)
