"""Lineage reports on the table reference graph derived from the stored profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.operators import lineage
from keyscout.sources.inputs import read_input


def table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into subject areas, the connected components formed by key matches."""
    return lineage.table_groups(read_input(spark, data_dir, "stored_profile"))


def table_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's direct and transitive dependents, with their distance in hops."""
    return lineage.table_dependents(read_input(spark, data_dir, "stored_profile"))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a topological load order: lookups load before the tables that reference them, and tables in a cycle load together."""
    return lineage.table_load_order(read_input(spark, data_dir, "stored_profile"))


def table_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table by how much of its schema depends on it, directly or transitively."""
    return lineage.table_importance(read_input(spark, data_dir, "stored_profile"))
