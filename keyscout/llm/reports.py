"""Reports that run each corpus operator with its production settings on a full table from an input directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, substring_index

from keyscout.definitions import load_sql_definition
from keyscout.llm import bpe, language, mixing, warc
from keyscout.llm.exact_dedup import find_exact_duplicates
from keyscout.llm.main_text import extract_main_text
from keyscout.llm.neighbours import find_nearest_neighbours
from keyscout.llm.simhash import find_near_duplicates
from keyscout.llm.tables import read_table
from keyscout.llm.toxicity import score_toxicity
from keyscout.llm.toxicity_training import train_toxicity_model
from keyscout.sources.scratch import resolve_output_dir

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_STEP = 20
NUM_NEIGHBOURS = 20


def load_report_sql(name: str) -> str:
    """Load the DuckDB SQL that defines a report's output."""
    return load_sql_definition(name, (__package__,))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    result = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return result.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and report the records read back."""
    archives = warc.write_warc(
        read_table(spark, data_dir, "pages"), resolve_output_dir(spark, output_dir)
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    captures = warc.resolve_revisits(warc.read_warc(archives))
    return captures.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to evaluate accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as plain text, with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STEP == 0), NUM_NEIGHBOURS
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, and include the text's SHA-256 in hex."""
    result = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return result.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix, cycling weights 5, 2, 1 over sources in name order."""
    stats = mixing.compute_document_stats(read_table(spark, data_dir, "documents"))
    mix = mixing.assign_copies(
        stats, mixing.plan_mix(stats, mixing.cyclic_weights(stats, SOURCE_WEIGHTS))
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(is_toxic) AS predicted"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.with_checksums(bpe.encode_and_decode(docs, vocabulary)).drop("token_ids")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k multilingual vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary(
        bpe.read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
