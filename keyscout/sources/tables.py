"""Versioned result tables on plain Parquet that can be overwritten during concurrent reads.

The table `out/lookups` is a series of directories `out/lookups.v<number>.<application id>`. Readers see the latest
committed version, so a failed write leaves the previous state intact. Concurrent writers are not supported.

An application deletes only the versions it wrote. Versions from earlier applications stay on disk until the
storage retention policy expires them; dropping such a table adds a tombstone version.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyscout.sources.files import Folder
from keyscout.sources.inputs import empty_dataframe

SUCCESS_MARKER = "_SUCCESS"
DROPPED_MARKER = "_DROPPED"
MANIFEST_FILE = "_BUCKETS"
VERSION_NAME_PATTERN = re.compile(
    r"(?P<table>.+)\.v(?P<number>\d+)\.(?P<writer>[\w-]+)"
)


class Manifest(NamedTuple):
    """Metadata for a bucketed table version: bucket directories (None if empty), sizes and newly replaced directories."""

    schema: str
    folders: list[str | None]
    sizes: list[int]
    replaced: list[str]

    def read(self, spark: SparkSession, parent_dir: str) -> DataFrame:
        """Read all buckets, resolving their paths relative to the table's parent directory."""
        paths = [f"{parent_dir}/{folder}" for folder in self.folders if folder]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )


def read_manifest(spark: SparkSession, location: str) -> Manifest | None:
    """Read a version's manifest, or return None if its directory contains the data files directly."""
    folder = Folder(spark, location)
    return (
        Manifest(**json.loads(folder.read(MANIFEST_FILE)))
        if folder.has(MANIFEST_FILE)
        else None
    )


def get_writer_id(spark: SparkSession) -> str:
    """Return the current application ID, sanitized for use in directory names."""
    return re.sub(r"[^\w-]", "-", spark.sparkContext.applicationId)


class _Version(NamedTuple):
    number: int
    writer: str
    name: str


class _Versions:
    """The version directories of one table, newest first."""

    def __init__(self, spark: SparkSession, table: str):
        parent_dir, _, self.table = str(table).rstrip("/").rpartition("/")
        self.folder = Folder(spark, parent_dir or ".")
        self.writer = get_writer_id(spark)
        matches = (VERSION_NAME_PATTERN.fullmatch(name) for name in self.folder.names())
        versions = (
            _Version(int(m["number"]), m["writer"], m[0])
            for m in matches
            if m and m["table"] == self.table
        )
        self.all = sorted(versions, reverse=True)

    def current(self, without_own: bool = False) -> str | None:
        """Return the version visible to readers, ignoring this application's versions if `without_own` is set."""
        for version in self.all:
            if without_own and version.writer == self.writer:
                continue
            if self.folder.has(f"{version.name}/{SUCCESS_MARKER}"):
                return version.name
            if self.folder.has(f"{version.name}/{DROPPED_MARKER}"):
                break
        return None

    def following(self) -> str:
        """Return the directory name of the next version."""
        number = self.all[0].number + 1 if self.all else 1
        return f"{self.table}.v{number:08d}.{self.writer}"

    def remove_own(self, keep: str | None = None) -> None:
        """Delete this application's versions, except `keep`.

        Deleting a directory can be slow, so the success marker is removed first to hide the version from readers.
        """
        for version in reversed(self.all):
            if version.writer == self.writer and version.name != keep:
                self.folder.remove(f"{version.name}/{SUCCESS_MARKER}")
                self.folder.remove(version.name)


def table_location(spark: SparkSession, table: str) -> str | None:
    """Return the directory of the table's current version, or None if the table does not exist."""
    versions = _Versions(spark, table)
    current_version = versions.current()
    return current_version and f"{versions.folder.path}/{current_version}"


def list_tables(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the tables in a directory."""
    matches = (
        VERSION_NAME_PATTERN.fullmatch(name) for name in Folder(spark, path).names()
    )
    return [
        name
        for name in sorted({m["table"] for m in matches if m})
        if table_location(spark, f"{path}/{name}")
    ]


def scan_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[str] = ("*",),
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a result table's current version, falling back to a plain Parquet path and then to the session catalog.

    Passing `schema` avoids reading a Parquet footer for schema inference.
    """
    table = str(table).rstrip("/")
    parent_dir = posixpath.dirname(table) or "."
    name = posixpath.basename(table)
    location = table_location(spark, table)
    if manifest := location and read_manifest(spark, location):
        df = manifest.read(spark, parent_dir)
    elif location or Folder(spark, parent_dir).has(name):
        df = (spark.read.schema(schema) if schema else spark.read).parquet(
            location or table
        )
    elif "/" not in table and spark.catalog.tableExists(table):
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        df = (
            spark.table(table).to(declared_schema)
            if declared_schema
            else spark.table(table)
        )
    else:
        raise FileNotFoundError(f"there is no table {table}")
    return df.select(*columns)


@contextmanager
def new_version(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield the path for a new table version, and commit it if the block succeeds.

    The previous version is retained for in-flight reads.
    """
    versions = _Versions(spark, table)
    previous_version = versions.current()
    next_version = versions.following()
    yield f"{versions.folder.path}/{next_version}"
    versions.folder.touch(f"{next_version}/{SUCCESS_MARKER}")
    versions.remove_own(keep=previous_version)


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Overwrite a table with `rows`, which may derive from the table itself, and return the new contents."""
    with new_version(rows.sparkSession, table) as location:
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def append_table(rows: DataFrame, table: str) -> DataFrame:
    """Append `rows` to a table with a matching schema, creating it if needed, and return the full table.

    Unlike an overwrite, an append is only as atomic as Spark's output committer.
    """
    spark = rows.sparkSession
    location = table_location(spark, table)
    if location is None:
        return replace_table(rows, table)
    existing_dtypes = spark.read.parquet(location).dtypes
    if rows.dtypes != existing_dtypes:
        raise ValueError(
            f"{table} has the columns {existing_dtypes}, not {rows.dtypes}"
        )
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def seed_table(rows: DataFrame, table: str) -> DataFrame:
    """Create a table from `rows` if it does not exist, and return its contents."""
    if table_location(rows.sparkSession, table) is None:
        return replace_table(rows, table)
    return scan_table(rows.sparkSession, table, schema=rows.schema)


def ensure_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Create an empty table with `schema` if it does not exist, and return its contents."""
    return seed_table(empty_dataframe(spark, schema), table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    versions = _Versions(spark, table)
    if versions.current(without_own=True):
        versions.folder.touch(f"{versions.following()}/{DROPPED_MARKER}")
    versions.remove_own()
