"""Build training examples from conversations by prefix-target expansion.

Each assistant turn becomes one example: all earlier turns are its context, and the loss mask covers only the reply.
Turns are grouped into parts of bounded size, so an example is a single row unless its conversation is very long.
In that case it has one row per part, to be concatenated in `part` order, and no task holds the whole conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    zeroifnull,
    zip_with,
)

from keyscout.llm.batches import null_to_empty
from keyscout.llm.groups import join_groups
from keyscout.session import shuffle_partitions
from keyscout.sources.scratch import spill

ASSISTANT = "assistant"
TURNS_PER_PART = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_start`, role, `role_end`, a newline, text, `turn_end` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker or `reserved` string. Escaped values contain no control strings, and `unescape` restores the originals.
    """

    turn_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters, none of them a backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must not appear inside a role or text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
        turn_start, role_end, turn_end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        pattern = lit(f"(?s){turn_start}(.*?){role_end}\n(.*?){turn_end}\n")
        roles, texts = (
            transform(regexp_extract_all(formatted, pattern, n), self.unescape)
            for n in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(role.alias("role"), text.alias("text")),
        )


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand (`conv_id`, `turn`, `role`, `text`) into (`conv_id`, `example`, `part`, `text`, `loss`) and two flags.

    `example` is the 1-based position of the example's final turn. `loss` holds the 0-based `start` and the `length`,
    in code points, of the escaped reply within `text`; it is null on context-only rows. `is_last` marks the example
    that spans the whole conversation. With `keep_unanswered`, a conversation that does not end with a reply also gets
    such an example, without a loss span, so that every turn appears in the output. `is_split` marks the rows of
    conversations with more than `turns_per_part` turns; all other rows are complete examples.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are separate turns, a
    null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    turns = turns.withColumn("conversation", struct("conv_id"))
    stats = turns.groupBy("conversation").agg(
        count("*").alias("group_size"), F.min("turn"), F.max("turn")
    )
    long_df = spill(
        stats.toDF("conversation", "group_size", "first", "last").filter(
            f"group_size > {turns_per_part}"
        )
    )
    turns = join_groups(turns, long_df, "conversation")
    to_parts = partial(
        _build_parts,
        template=template,
        keep_unanswered=keep_unanswered,
        turns_per_part=turns_per_part,
    )

    defaults = {
        "turns_before": lit(0),
        "parts_before": lit(0),
        "turns": lit(None),
        "parts": lit(1),
    }
    single_parts = to_parts(
        turns.filter("group_size IS NULL").withColumns(defaults), ["conv_id"]
    )
    examples = _reply_rows(single_parts).withColumn("is_split", lit(False))
    if long_df.isEmpty():
        return examples

    # Bucket each long conversation by turn number into slots of roughly `turns_per_part` turns.
    bucket = expr(
        f"floor((1D * turn - first) * group_size / (1D * last - first + 1) / {turns_per_part}) AS stretch"
    )
    bucketed = turns.filter("group_size IS NOT NULL").withColumn(
        "slot", struct("conversation", bucket)
    )
    parts = spill(
        to_parts(
            _with_positions(bucketed.drop("group_size"), turns_per_part),
            ["conv_id", "slot"],
        )
    )
    split_examples = _reply_rows(parts).unionByName(
        _context_rows(parts), allowMissingColumns=True
    )
    return examples.union(split_examples.withColumn("is_split", lit(True)))


def loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text of an example row's loss span, or null if it has none."""
    return template.unescape(
        substring("text", col("loss.start") + 1, col("loss.length"))
    )


def _with_positions(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add turn and part offsets per slot and totals per conversation, computed from per-slot row counts."""
    slot_counts = turns.groupBy("slot").agg(count("*").alias("group_size"))
    parts_in_slot = ceil(col("group_size") / turns_per_part)
    conv_window = Window.partitionBy("slot.conversation")
    preceding_window = conv_window.orderBy(asc_nulls_last("slot.stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = {
        "turns_before": F.sum("group_size").over(preceding_window),
        "parts_before": F.sum(parts_in_slot).over(preceding_window),
        "turns": F.sum("group_size").over(conv_window),
        "parts": F.sum(parts_in_slot).over(conv_window),
    }
    return join_groups(turns, spill(slot_counts.withColumns(totals)), "slot")


def _build_parts(
    placed: DataFrame,
    slot: list[str],
    template: ChatTemplate,
    keep_unanswered: bool,
    turns_per_part: int,
) -> DataFrame:
    """Group turns into (`conv_id`, `part`, `parts`, `text`, `targets`), where a target is an example's final turn."""
    slot_window = Window.partitionBy(*slot).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    unbounded_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slot_window)
    numbered = placed.select(
        *slot,
        "parts",
        (zeroifnull("parts_before") + floor((row_number - 1) / turns_per_part)).alias(
            "part"
        ),
        (zeroifnull("turns_before") + row_number).alias("example"),
        coalesce("turns", count("*").over(unbounded_window)).alias("turns"),
        "role",
        "text",
    ).select(
        "*",
        (col("role") == ASSISTANT).alias("is_reply"),
        concat(
            lit(template.turn_start),
            template.escape("role"),
            lit(template.role_end + "\n"),
        ).alias("head"),
        template.escape("text").alias("body"),
    )
    rendered = concat("head", "body", lit(template.turn_end + "\n")).alias("text")
    lengths = (
        length("head").alias("head"),
        length("body").alias("body"),
        length(rendered).alias("size"),
    )
    turn = struct(
        "example", expr("example = turns AS is_last"), "is_reply", rendered, *lengths
    )
    grouped = numbered.groupBy(*slot, "part", "parts").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    offsets_sql = "transform(turns, (turn, n) -> aggregate(slice(turns.size, 1, n), 0, (sum, size) -> sum + size))"
    targets = f"""zip_with(turns, {offsets_sql}, (turn, start) -> struct(
        turn.example AS example,
        turn.is_last AS is_last,
        start + turn.size AS text_end,
        IF(turn.is_reply, struct(start + turn.head AS start, turn.body AS length), NULL) AS loss
    ))"""
    return grouped.selectExpr(
        "conv_id",
        "part",
        "parts",
        "array_join(turns.text, '') AS text",
        f"filter({targets}, target -> target.loss IS NOT NULL OR (target.is_last AND {keep_unanswered})) AS targets",
    )


def _explode_targets(parts: DataFrame) -> DataFrame:
    """Return one row per target. Spark can prune a filtered-out branch through `explode`, but not through `inline`."""
    return parts.withColumn("target", explode("targets")).select("*", "target.*")


def _reply_rows(parts: DataFrame) -> DataFrame:
    """Return the final part of each example, truncated after the example's last turn."""
    targets = _explode_targets(parts)
    return targets.selectExpr(
        "conv_id", "example", "part", "left(text, text_end) AS text", "loss", "is_last"
    )


def _context_rows(parts: DataFrame) -> DataFrame:
    """Replicate each part for every example that ends in a later part. Each pair of parts has its own join key."""
    keys = ["conversation", "part", "later"]
    partitions = shuffle_partitions(parts.sparkSession)
    parts = parts.withColumn("conversation", struct("conv_id"))
    texts = parts.filter("part < parts - 1").selectExpr(
        "*", "explode(sequence(part + 1, parts - 1)) AS later"
    )
    targets = parts.filter("part > 0").selectExpr(
        "conv_id", "conversation", "part AS later", "targets"
    )
    targets = targets.withColumn("part", expr("explode(sequence(0L, later - 1))"))
    df = (
        texts.select(*keys, "text")
        .repartition(partitions, *keys)
        .join(targets.repartition(partitions, *keys), keys)
    )
    return _explode_targets(df).select("conv_id", "example", "part", "text", "is_last")
