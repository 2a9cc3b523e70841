"""Audit formatted chat examples to verify that they contain each turn and train on each reply exactly once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, length, lit, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyscout.llm.chat import ChatTemplate, loss_text

AUDIT_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT, n_replies BIGINT"
)
ROWS_PER_BATCH = 10_000


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one `AUDIT_SCHEMA` row per conversation in the output of `expand_examples(..., keep_unanswered=True)`.

    `turns_sha256` hashes role, newline, text, newline for each turn parsed from the last example. `loss_sha256`
    hashes the unescaped loss spans of all examples in order. Context is reduced to its length before any shuffle.
    """
    turns = when(col("is_last"), template.parse(col("text"))).otherwise(array())
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = examples.withColumns(
        {"turns": lines, "reply": loss_text(template), "chars": length("text")}
    )
    return _audit_single_part(parsed.where("NOT is_split")).unionByName(
        _audit_multipart(parsed.where("is_split"))
    )


def _audit_single_part(parsed: DataFrame) -> DataFrame:
    """Audit single-part conversations, whose rows are few and still co-located right after expansion."""
    sorted_rows_sql = "sort_array(collect_list(struct(example, turns, reply)))"
    agg_exprs = [
        "sum(size(turns)) AS n_turns",
        f"sha2(array_join(flatten({sorted_rows_sql}.turns), ''), 256) AS turns_sha256",
        "zeroifnull(sum(length(reply))) AS loss_chars",
        f"sha2(array_join({sorted_rows_sql}.reply, ''), 256) AS loss_sha256",
        "sum(chars) AS formatted_chars",
        "count(reply) AS n_replies",
    ]
    return parsed.groupBy("conv_id").agg(*map(expr, agg_exprs))


def _audit_multipart(parsed: DataFrame) -> DataFrame:
    """Audit multipart conversations. SHA-256 is sequential, so each is streamed through one hash in constant memory."""
    keys = ["conv_id", "example", "part"]
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _audit_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_df = (
        parsed.select(*keys, "turns", "reply", "chars")
        .repartition("conv_id")
        .sortWithinPartitions(*keys)
    )
    return sorted_df.mapInArrow(audit_partition, AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, rows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_replies"], 0)
    for row in rows:
        turns_hash.update("".join(row["turns"]).encode())
        totals["n_turns"] += len(row["turns"])
        totals["formatted_chars"] += row["chars"]
        if row["reply"] is not None:
            loss_hash.update(row["reply"].encode())
            totals["loss_chars"] += len(row["reply"])
            totals["n_replies"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
