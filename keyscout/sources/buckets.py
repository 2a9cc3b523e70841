"""Bucketed result tables whose updates rewrite only the affected buckets.

Rows are hash-partitioned into buckets. Each table version (see `tables`) stores only a manifest of bucket directories,
so one atomic commit replaces some buckets and reuses the rest without reading them.
A table starts with one bucket and is rebucketed into at least twice as many when the mean bucket size is too large.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from keyscout.sources.files import Folder
from keyscout.sources.inputs import empty_dataframe
from keyscout.sources.tables import (
    MANIFEST_FILE,
    Manifest,
    new_version,
    read_manifest,
    table_location,
    get_writer_id,
)

MAX_MEAN_BUCKET_BYTES = 16 * 2**20


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table readable with `scan_table`. Supports one writer at a time."""

    table: str
    schema: str
    bucket_by: Sequence[str]

    def create(self, spark: SparkSession) -> None:
        """Create an empty table if it doesn't exist."""
        if table_location(spark, self.table) is None:
            self._commit(spark, *[self._manifest(spark)] * 2)

    def read(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the rows of `keys` hash to."""
        manifest = self._manifest(keys.sparkSession)
        return self._read(
            keys.sparkSession, manifest, self._touched(keys, len(manifest.folders))
        )

    def update(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the buckets that `keys` hash to (all, if rebucketing) using `transform`, and return their new rows.

        `transform` must preserve unrelated rows and may only add rows to the affected buckets.
        """
        spark = keys.sparkSession
        old = self._manifest(spark)
        count = len(old.folders)
        while sum(old.sizes) > count * MAX_MEAN_BUCKET_BYTES:
            count *= 2
        if count == len(old.folders):
            input_buckets = output_buckets = self._touched(keys, count)
            new = Manifest(self.schema, list(old.folders), list(old.sizes), [])
        else:
            input_buckets, output_buckets = range(len(old.folders)), range(count)
            new = Manifest(self.schema, [None] * count, [0] * count, [])

        commit_dir = f"{posixpath.basename(self.table)}.buckets/{uuid.uuid4().hex}.{get_writer_id(spark)}"
        rows = transform(self._read(spark, old, input_buckets)).to(
            empty_dataframe(spark, self.schema).schema
        )
        self._write(rows, f"{self._parent}/{commit_dir}", count)
        parent = Folder(spark, self._parent)
        for bucket in output_buckets:
            bucket_dir = f"{commit_dir}/bucket={bucket}"
            new.folders[bucket], new.sizes[bucket] = (
                (bucket_dir, parent.size(bucket_dir))
                if parent.has(bucket_dir)
                else (None, 0)
            )
        new.replaced.extend(
            filter(None, (old.folders[bucket] for bucket in input_buckets))
        )
        self._commit(spark, old, new)
        return self._read(spark, new, output_buckets)

    @property
    def _parent(self) -> str:
        return posixpath.dirname(self.table) or "."

    def _manifest(self, spark: SparkSession) -> Manifest:
        location = table_location(spark, self.table)
        manifest = (
            read_manifest(spark, location)
            if location
            else Manifest(self.schema, [None], [0], [])
        )
        if manifest is None:
            raise ValueError(f"the table {self.table} exists, but not in buckets")
        return manifest

    def _bucket(self, count: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(count)).alias("bucket")

    def _touched(self, keys: DataFrame, count: int) -> Sequence[int]:
        return (
            [0]
            if count == 1
            else [
                row.bucket
                for row in keys.select(self._bucket(count)).distinct().collect()
            ]
        )

    def _read(
        self, spark: SparkSession, manifest: Manifest, buckets: Sequence[int]
    ) -> DataFrame:
        return manifest._replace(
            folders=[manifest.folders[bucket] for bucket in buckets]
        ).read(spark, self._parent)

    def _write(self, rows: DataFrame, path: str, count: int) -> None:
        if count == 1:
            rows.write.parquet(f"{path}/bucket=0")
        else:
            bucketed = rows.select("*", self._bucket(count)).hint("rebalance", "bucket")
            bucketed.write.parquet(path, partitionBy="bucket")

    def _commit(self, spark: SparkSession, old: Manifest, new: Manifest) -> None:
        """Commit the new manifest, then delete this application's directories that neither `old` nor `new` uses."""
        with new_version(spark, self.table) as location:
            Folder(spark, location).write(MANIFEST_FILE, json.dumps(new._asdict()))
        referenced_dirs = {
            posixpath.dirname(bucket_dir)
            for bucket_dir in [*old.folders, *new.folders]
            if bucket_dir
        }
        for bucket_dir in old.replaced:
            commit_dir = posixpath.dirname(bucket_dir)
            if commit_dir.endswith(f".{get_writer_id(spark)}"):
                Folder(spark, self._parent).remove(
                    bucket_dir if commit_dir in referenced_dirs else commit_dir
                )
