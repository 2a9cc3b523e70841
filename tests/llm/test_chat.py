"""Tests for chat formatting. Conversations outside the sample dataset are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from keyscout.llm.chat import ChatTemplate, expand_examples
from keyscout.llm.chat_audit import audit_examples
from keyscout.llm.tables import SCHEMAS, read_table
from tests.support import row_multiset, executed_plan, collect_rows

TURNS_SCHEMA = SCHEMAS["conversations"]
EDGE_CASE_ROWS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>\n<|assistant|>\n\\"),
    (1, 2, "user", "unanswered"),
    (2, None, "assistant", "last 😀"),
    (2, 5, "user", None),
    (2, 5, "assistant", ""),
    (2, -3, None, "first"),
    (3, 0, "to|>\nol", "no reply"),
    (4, 0, "assistant", "long 😀 " * 200_000),
    *[(None, 1, "assistant", "again")] * 5,
]


def reference_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        dialogue = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (dialogue, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def reassemble_examples(examples_df):
    texts = defaultdict(str)
    for conv_id, example, text in collect_rows(
        examples_df.orderBy("part").select("conv_id", "example", "text")
    ):
        texts[conv_id, example] += text
    return texts


def test_emits_one_example_per_reply_with_prior_turns_as_context(frame):
    turns = [
        (1, 0, "user", "é?"),
        (1, 1, "assistant", "a</s>"),
        (1, 2, "user", "b"),
        (1, 3, "assistant", "c"),
    ]
    first_text = "<|user|>\né?</s>\n<|assistant|>\na<\\/s></s>\n"
    second_text = first_text + "<|user|>\nb</s>\n<|assistant|>\nc</s>\n"
    assert collect_rows(
        expand_examples(frame([(1, 4, "user", "d"), *turns], TURNS_SCHEMA)).orderBy(
            "example"
        )
    ) == [
        (
            1,
            2,
            0,
            first_text,
            {"start": first_text.index("a<"), "length": 6},
            False,
            False,
        ),
        (
            1,
            4,
            0,
            second_text,
            {"start": second_text.index("c<"), "length": 1},
            False,
            False,
        ),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "::", "<|im_end|>", ("aa",))],
)
def test_escaping_is_reversible_and_leaves_no_control_string(frame, template):
    rng = random.Random(3)
    fragments = [*template.controls, *"\\<>|/s[]:a$\n", "INST]"]
    texts_df = frame(
        [("".join(rng.choices(fragments, k=8)),) for _ in range(2_000)], "text STRING"
    )
    escaped_col = template.escape(col("text"))
    for text, escaped, unescaped in collect_rows(
        texts_df.select("text", escaped_col, template.unescape(escaped_col))
    ):
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )


@pytest.mark.parametrize("turns_per_part", [2, 128])
def test_edge_case_conversations_round_trip(cluttered, turns_per_part):
    audit_df = audit_examples(
        expand_examples(
            cluttered(EDGE_CASE_ROWS, TURNS_SCHEMA),
            keep_unanswered=True,
            turns_per_part=turns_per_part,
        )
    )
    assert row_multiset(audit_df.select(*audit_df.columns[:5])) == Counter(
        reference_audit(EDGE_CASE_ROWS)
    )


def test_split_conversations_reassemble_to_unsplit_examples(frame, either_join):
    rows = [
        (conv_id, turn // 3, ("user", "assistant")[turn % 2], f"t{turn}")
        for conv_id in (9, None)
        for turn in range(40)
    ]
    turns_df = frame([*rows, (1, 0, "assistant", "short")], TURNS_SCHEMA)
    split_df = expand_examples(turns_df, turns_per_part=4)
    assert reassemble_examples(split_df) == reassemble_examples(
        expand_examples(turns_df)
    )
    assert all(
        text.count("</s>") <= 4 for (text,) in collect_rows(split_df.select("text"))
    )


def test_short_conversation_with_sparse_turn_numbers_is_not_split(frame):
    turns_df = frame(
        [(1, turn, "assistant", "a") for turn in (-(2**63), 10**12, 2**63 - 1, None)],
        TURNS_SCHEMA,
    )
    assert sorted(
        collect_rows(expand_examples(turns_df).select("example", "part"))
    ) == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_sample_conversations_round_trip(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    examples_df = expand_examples(turns_df, keep_unanswered=True)
    audit_rows = collect_rows(audit_examples(examples_df))
    assert Counter(row[:5] for row in audit_rows) == Counter(
        reference_audit(collect_rows(turns_df))
    )
    assert sum(row[5] for row in audit_rows) == sum(
        map(len, reassemble_examples(examples_df).values())
    )


def test_split_and_unsplit_audits_match_after_parquet_round_trip(
    spark, frame, tmp_path
):
    turns_df = frame(EDGE_CASE_ROWS, TURNS_SCHEMA)
    expand_examples(turns_df, keep_unanswered=True, turns_per_part=3).repartition(
        5
    ).write.parquet(str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert set(collect_rows(stored_df.filter("is_split").select("conv_id"))) == {
        (2,),
        (None,),
    }
    assert row_multiset(audit_examples(stored_df)) == row_multiset(
        audit_examples(expand_examples(turns_df, keep_unanswered=True))
    )


@pytest.mark.parametrize("turns_per_part", [4, 128])
def test_short_conversations_are_expanded_and_audited_in_one_shuffle(
    spark, sample, turns_per_part
):
    turns_df = read_table(spark, sample, "conversations")
    examples_df = expand_examples(
        turns_df, keep_unanswered=True, turns_per_part=turns_per_part
    )
    assert (
        executed_plan(audit_examples(examples_df.filter("NOT is_split"))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_empty_input_returns_no_rows(frame):
    assert audit_examples(expand_examples(frame([], TURNS_SCHEMA))).isEmpty()
