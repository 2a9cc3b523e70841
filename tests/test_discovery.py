"""Tests for the discovery job's CLI and repeated runs against the same output directory."""

import logging
from pathlib import Path

import pytest

from keyscout import scan_table
from keyscout.sources.scratch import get_checkpoint_dir
from keyscout.sources.tables import list_tables, table_location
from tests.support import row_multiset, utc_day, feed, record, write_inputs


@pytest.fixture(scope="module")
def estate(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("estate"),
        registry=[feed("Ticket"), feed("Tag", enabled=False)],
        allowed_databases=[("shop",)],
        catalog_columns=[
            ("shop", "sales", table, "TagId", 1, "int", True)
            for table in ("Ticket", "Tag")
        ],
        key_constraints=[("shop", "sales", "Tag", "TagId", "pk", "PK", 1)],
        partition_stats=[("shop", "sales", "Tag", 1, 1, 2)],
        source_records=[
            record(n, table, {"TagId": str(n % 2)})
            for n, table in enumerate(["Tag", "Tag", "Ticket"])
        ],
    )


def test_discover_command(spark, command, estate, tmp_path):
    options = ["--run-time", "2025-01-03", "--allow", "shop", "--notify", "report"]
    location = command("discover", "--input", estate, "--output", tmp_path, *options)
    assert row_multiset(spark.read.parquet(location).select("load_ts")) == {
        (utc_day(2),): 2
    }
    report_dir = Path(table_location(spark, f"{tmp_path}/mapping_report"))
    assert any(
        "shop | sales | Tag | TagId | None" in part_file.read_text()
        for part_file in report_dir.glob("part-*")
    )


def test_list_and_report_commands(spark, command, estate, tmp_path):
    assert "registry_targets" in command("list")
    assert "Ticket" in command("report", "registry_targets", "--input", estate)
    assert (
        spark.read.parquet(
            command(
                "report", "registry_targets", "--input", estate, "--output", tmp_path
            )
        ).count()
        == 2
    )
