"""Tests for atomic table writes and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from keyscout.session import run_concurrently
from keyscout.sources import scratch, tables
from tests.support import row_multiset, collect_rows, write_rows


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/numbers"


@pytest.fixture
def earlier_version(tmp_path):
    """Create a committed table version owned by another Spark application."""
    version_dir = tmp_path / "numbers.v00000001.app-earlier"
    write_rows(version_dir / "part.parquet", [(7,)], "id BIGINT")
    (version_dir / tables.SUCCESS_MARKER).touch()
    return version_dir


def test_replace_table_can_overwrite_its_own_source(spark, table, tmp_path):
    current_df = tables.replace_table(spark.range(1), table)
    for _ in range(3):
        previous_df = current_df
        current_df = tables.replace_table(current_df.selectExpr("id + 1 AS id"), table)
    assert (
        collect_rows(tables.scan_table(spark, table)),
        collect_rows(previous_df),
    ) == ([(3,)], [(2,)])
    assert len(list(tmp_path.iterdir())) == 2


def test_failed_write_preserves_previous_version(spark, table):
    tables.replace_table(spark.range(1), table)
    with pytest.raises(PySparkException):
        tables.replace_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
            table,
        )
    assert collect_rows(tables.scan_table(spark, table)) == [(0,)]
    assert tables.replace_table(spark.range(2), table).count() == 2


def test_scan_ignores_uncommitted_version(spark, table, earlier_version):
    write_rows(Path(f"{table}.v00000002.app-crashed/part.parquet"), [(8,)], "id BIGINT")
    assert collect_rows(tables.scan_table(spark, table)) == [(7,)]


def test_ensure_creates_table_only_if_missing(spark, table):
    assert tables.ensure_table(spark, table, "id BIGINT").isEmpty()
    assert tables.scan_table(spark, table).dtypes == [("id", "bigint")]
    tables.append_table(spark.range(2), table)
    assert tables.ensure_table(spark, table, "id BIGINT").count() == 2


def test_append_creates_table_keeps_duplicates_and_rejects_schema_mismatch(
    spark, table
):
    tables.append_table(spark.range(1), table)
    assert row_multiset(tables.append_table(spark.range(2), table)) == {
        (0,): 2,
        (1,): 1,
    }
    with pytest.raises(ValueError):
        tables.append_table(spark.range(1).toDF("other"), table)


def test_drop_deletes_own_files_and_ignores_missing_table(spark, table, tmp_path):
    tables.drop_table(spark, table)
    tables.replace_table(spark.range(1), table)
    tables.replace_table(spark.range(1), f"{table}_too")
    tables.drop_table(spark, table)
    assert (
        tables.list_tables(spark, str(tmp_path)) == ["numbers_too"]
        and len(list(tmp_path.iterdir())) == 1
    )
    with pytest.raises(FileNotFoundError):
        tables.scan_table(spark, table)


def test_files_from_other_applications_are_never_deleted(spark, table, earlier_version):
    for row_count in (1, 2, 3):
        tables.replace_table(spark.range(row_count), table)
    for _ in range(2):
        tables.drop_table(spark, table)
        assert tables.table_location(spark, table) is None
    assert (earlier_version / "part.parquet").exists()
    assert tables.ensure_table(spark, table, "id BIGINT").isEmpty()


def test_drop_is_noop_if_already_dropped_by_another_application(
    spark, table, earlier_version, tmp_path
):
    marker = tmp_path / "numbers.v00000002.app-earlier" / tables.DROPPED_MARKER
    marker.parent.mkdir()
    marker.touch()
    tables.drop_table(spark, table)
    assert sorted(tmp_path.iterdir()) == [earlier_version, marker.parent]


def test_scan_supports_plain_parquet_and_catalog_tables(spark, table):
    spark.range(2).write.parquet(table)
    spark.range(3).selectExpr("'x' AS extra", "int(id) AS id").createOrReplaceTempView(
        "scanned_numbers"
    )
    assert tables.scan_table(spark, table).count() == 2
    assert tables.scan_table(spark, "scanned_numbers", schema="id BIGINT").dtypes == [
        ("id", "bigint")
    ]


def test_scratch_scope_deletes_only_unretained_files_created_in_scope(spark, table):
    outer_df = scratch.spill(spark.range(1))
    table_df = tables.replace_table(spark.range(1), table)
    with scratch.scratch_scope() as retain:
        (temp_df,) = run_concurrently(spark, lambda: scratch.spill(outer_df))
        temp_files = temp_df.inputFiles()
        retained_df = retain(scratch.materialize(temp_df))
    scratch.delete_scratch_files(table_df)
    assert outer_df.count() == retained_df.count() == table_df.count() == 1
    assert temp_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in temp_files
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in scratch.spill(spark.range(3)).inputFiles()
    )
    assert scratch.materialize(spark.range(3)).count() == 3 and any(
        Path(checkpoint_dir).glob("*/rdd-*")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
