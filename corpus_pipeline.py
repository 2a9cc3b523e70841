"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the session's shared
directory, so losing an executor only requires recomputing the current stage.
All stages except the last preserve the input columns, and all return an empty DataFrame for empty input.

Tasks process text in small batches. Because stages are evaluated lazily, calling one directly leaves the
session's batch sizes reduced. `run` restores the original settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscout.llm import bpe, exact_dedup, language, mixing, simhash
from keyscout.llm.reports import SOURCE_WEIGHTS, load_multilingual_vocabulary
from keyscout.llm.tables import read_table
from keyscout.session import session_settings, small_batch_settings, use_small_batches
from keyscout.sources.scratch import delete_scratch_files, spill


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on documents with a `lang` label and drop documents in unrecognized languages.

    Texts that are null, empty or contain no letters are always dropped. Without any labels, nothing else is dropped.
    """
    use_small_batches(spark)
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    use_small_batches(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. All texts without words form one cluster."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that every source, including null, gets its target share of words.

    Documents without words are dropped.
    """
    use_small_batches(spark)
    doc_stats = mixing.compute_document_stats(docs)
    plan = mixing.plan_mix(doc_stats, mixing.cyclic_weights(doc_stats, SOURCE_WEIGHTS))
    delete_scratch_files(doc_stats)
    return mixing.mix_documents(docs, plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, token count, and checksums of the ids and the decoded bytes.

    Null or empty text produces no tokens.
    """
    use_small_batches(spark)
    return bpe.with_checksums(
        bpe.encode_and_decode(docs, load_multilingual_vocabulary())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with session_settings(spark, small_batch_settings(spark)):
        for _, stage in STAGES:
            previous_docs, docs = docs, spill(stage(spark, docs, sf_dir))
            delete_scratch_files(previous_docs)
    return docs
