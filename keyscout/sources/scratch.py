"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from keyscout.sources.files import Folder

# Maps each `materialize` or `spill` result to its directory. `delete_scratch_files` only deletes these directories.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="keyscout-")
    if posixpath.normpath(urlsplit(checkpoint_dir).path or "/") not in (
        context.getCheckpointDir() or ""
    ):
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/keyscout-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch path if none is given."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and truncate their lineage, so that downstream steps can reuse the result."""
    get_checkpoint_dir(rows.sparkSession)
    result_df = rows.checkpoint()
    return _register_scratch_result(
        result_df,
        result_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def spill(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for iterative algorithms and large results with many repeated names.

    A checkpoint retains its plan's size estimate, which each iteration squares until planning stalls.
    Parquet scans use the actual file size instead.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return _register_scratch_result(
        rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir), scratch_dir
    )


def delete_scratch_files(*dfs: DataFrame) -> None:
    """Delete the files of materialized or spilled results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _folders.pop(df, None):
            remove_scratch_dir(df.sparkSession, scratch_dir)


def remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a scratch directory that the current job created under the checkpoint directory."""
    parent, name = scratch_dir.rsplit("/", 1)
    Folder(spark, parent).remove(name)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the results materialized or spilled in the block, except those passed to the yielded function."""
    scope_dfs, parent_scope = [], _scope.get()

    def retain(df: DataFrame) -> DataFrame:
        scope_dfs.remove(df)
        if parent_scope is not None:
            parent_scope.append(df)
        return df

    token = _scope.set(scope_dfs)
    try:
        yield retain
    finally:
        _scope.reset(token)
        delete_scratch_files(*scope_dfs)


def _register_scratch_result(df: DataFrame, scratch_dir: str) -> DataFrame:
    _folders[df] = scratch_dir
    if (scope_dfs := _scope.get()) is not None:
        scope_dfs.append(df)
    return df


def collect_aggregates(rows: DataFrame, /, **aggregates: str) -> Row:
    """Collect named SQL aggregates over all rows, for steps that choose a strategy based on data size."""
    (result,) = rows.selectExpr(
        *(f"{sql} AS `{name}`" for name, sql in aggregates.items())
    ).collect()
    return result
