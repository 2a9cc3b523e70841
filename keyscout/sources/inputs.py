"""Read input tables and create DataFrames from small in-memory lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyscout.schemas import INPUT_SCHEMAS, TARGETS_SCHEMA


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, like: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or with the schema of the input named by `like`."""
    return spark.read.schema(INPUT_SCHEMAS[like or name]).parquet(
        input_path(data_dir, name)
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Uses Arrow so that Spark has size statistics for it."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return literal_rows(spark, [], schema)


def inline_targets(
    spark: SparkSession, tables: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a targets DataFrame from (database, schema, table) tuples."""
    return literal_rows(spark, tables, TARGETS_SCHEMA)
