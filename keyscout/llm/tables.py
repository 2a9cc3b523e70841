"""Corpus tables and the schemas that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema, including any extra columns."""
    return spark.read.parquet(input_path(data_dir, name))
