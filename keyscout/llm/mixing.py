"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Each document gets a sampling rate, which is its expected number of copies. Rates stay as close to 1 as possible in
relative entropy, subject to each source meeting its target word count and no rate exceeding `max_copies`. This gives

    rate = min(max_copies, exp(tilt * size ** length_power))

with one `tilt` per source, which minimizes the convex dual. The gradient is the source's expected word count minus
its target, and each Newton iteration is one aggregation. The rates are then rounded to integer copy counts. The
resulting plan has one row per source, so applying it never shuffles document text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from keyscout.llm.batches import null_to_empty
from keyscout.llm.groups import join_groups, wrap_rows
from keyscout.operators.rows import with_offsets
from keyscout.sources.scratch import delete_scratch_files, collect_aggregates, spill

# Convergence tolerance for Newton's method, relative to the target. The rounding step corrects the residual.
TOLERANCE = 1e-4
MAX_ITERATIONS = 200
PRIORITY_LEVELS = 1024


@dataclass(frozen=True)
class MixRules:
    """Settings for a mix of `share` times the corpus word count, with at most `max_copies` copies per document.

    With `length_power` 1, documents are weighted equally in the entropy, so long ones are tilted most. With 0, words
    are weighted equally, and all documents in a source get the same rate.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(
                "a mix needs share >= 0, max_copies >= 1 and length_power between 0 and 1"
            )

    @property
    def leverage(self) -> str:
        """SQL expression for the length-based factor that scales the tilt for a document."""
        return f"pow(size, {self.length_power}D)"

    @property
    def rate(self) -> str:
        """SQL expression for a document's sampling rate under its source's plan."""
        return f"""CASE
            WHEN size = 0 OR target = 0 THEN 0D
            WHEN target >= {self.max_copies} * source_size THEN {self.max_copies}D
            ELSE least({self.max_copies}D, exp(tilt * {self.leverage}))
        END"""


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Materialize planning statistics for each (`doc_id`, `source`, `text`) row so the text is read only once.

    `size` is the word count, splitting on ASCII whitespace. A null source is treated like any other source.
    """
    return spill(
        docs.select(
            "doc_id",
            *(column.alias(name) for name, column in _document_stat_columns().items()),
        )
    )


def cyclic_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning weights round-robin to sources in code point order, nulls last."""
    sources = with_offsets(
        doc_stats.select("origin.source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select("source", weights[col("offset") % len(cycle)].alias("weight"))


def plan_mix(
    doc_stats: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Build and materialize a plan with one row per source from document statistics and (`source`, `weight`) rows.

    The word budget is allocated by weight. Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed until no target exceeds its cap. A source without a positive weight gets a target of zero.
    Weights for a source listed more than once are summed.
    """
    histogram = spill(
        doc_stats.groupBy("origin", "size").agg(
            count("*").alias("docs"), F.sum("size").alias("words")
        )
    )
    weights = weights.filter("weight > 0").groupBy(
        _document_stat_columns()["origin"].alias("origin")
    )
    sources = histogram.groupBy("origin").agg(
        F.sum("docs").alias("group_size"),
        F.sum("words").alias("source_size"),
        expr(f"try_divide(sum(words * {rules.leverage}), sum(words)) AS mean_leverage"),
    )
    sources = spill(
        sources.join(
            weights.agg(expr("sum(double(weight)) AS weight")), "origin", "left"
        )
    )
    tilts = _solve_tilts(histogram, _with_targets(sources, rules), rules)
    plan = spill(tilts.join(_rounding_cutoffs(doc_stats, tilts, rules), "origin"))
    delete_scratch_files(histogram, sources, tilts)
    return plan


def assign_copies(
    doc_stats: DataFrame, plan: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` for each row of `doc_stats`.

    `copies` is the rate rounded down or up. A source's word count misses its target by at most half a rounding group:
    one document or, in a large source, about a thousandth of the documents in a size class. Documents with no words
    get no copies, and exact duplicate rows are rounded identically. The result is independent of partitioning.
    """
    columns = [
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    ]
    return _with_copies(doc_stats, plan, rules).select(*columns)


def mix_documents(
    docs: DataFrame, plan: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Resample the documents `plan` was built for, using the counts from `assign_copies` and keeping all columns."""
    sampled = _with_copies(
        wrap_rows(docs, **_document_stat_columns()), plan, rules
    ).filter("copies > 0")
    return sampled.withColumn("copy", expr("explode(sequence(1, copies))")).select(
        "row.*"
    )


def _document_stat_columns() -> dict[str, Column]:
    return {
        "origin": struct("source"),
        "size": regexp_count(null_to_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast(
            "bigint"
        ),
        "draw": (shiftrightunsigned(xxhash64("doc_id", "text"), 12) + 0.5) / 2**52,
    }


def _with_targets(sources: DataFrame, rules: MixRules) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = f"{rules.max_copies}D * source_size"
    words_per_weight, num_capped = 0.0, None
    while True:
        is_capped = f"{words_per_weight!r}D * weight >= {cap}"
        totals = collect_aggregates(
            sources,
            full=f"count_if({is_capped})",
            words=f"{rules.share!r}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))",
            weight=f"sum(IF({is_capped}, 0, weight))",
        )
        if totals.full == num_capped or not totals.weight:
            return sources.withColumn(
                "target",
                expr(f"least({cap}, {words_per_weight!r}D * coalesce(weight, 0))"),
            )
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        num_capped = totals.full


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, rules: MixRules
) -> DataFrame:
    """Solve the dual with Newton's method. The Hessian is diagonal because each document has one source.

    Steps use the log of the expected word count, which is nearly linear in the tilt. A step that would leave the
    bracketing interval falls back to bisection. Tilts are stored in single precision so that the summation order
    across tasks does not affect them.
    """
    fixed_columns = ["origin", "group_size", "source_size", "target"]
    log_ratio = "coalesce(ln(try_divide(target, source_size)), 0)"
    state = sources.selectExpr(
        *fixed_columns,
        f"float({log_ratio} / coalesce(mean_leverage, 1)) AS tilt",
        f"least(0, 2 * {log_ratio}) AS low",
        f"greatest(0, 2 * {log_ratio}) AS high",
    )
    for _ in range(MAX_ITERATIONS):
        totals = (
            join_groups(histogram, state, "origin")
            .withColumn("rate", expr(rules.rate))
            .groupBy(*fixed_columns, "tilt", "low", "high")
            .agg(
                expr("sum(words * rate) AS expected"),
                expr(
                    f"sum(IF(rate < {rules.max_copies}, words * rate * {rules.leverage}, 0)) AS hessian"
                ),
            )
        )
        updated = totals.selectExpr(
            *fixed_columns,
            "tilt",
            f"abs(expected - target) <= greatest(0.1, {TOLERANCE} * target) AS is_solved",
            "tilt - try_divide(expected * ln(try_divide(expected, target)), hessian) AS newton",
            "IF(expected < target, tilt, low) AS low",
            "IF(expected > target, tilt, high) AS high",
        )
        tilt = "CASE WHEN is_solved THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        prev_state = state
        state = spill(updated.withColumn("tilt", expr(tilt).cast("float")))
        delete_scratch_files(prev_state)
        if state.filter("NOT is_solved").isEmpty():
            return state
    raise RuntimeError(f"the mix did not converge in {MAX_ITERATIONS} iterations")


def _with_priorities(df: DataFrame, plan: DataFrame, rules: MixRules) -> DataFrame:
    """Add each row's `rate`, its integer part `whole`, its `size_class`, and its `priority` for rounding up.

    Priorities follow Pareto sampling (Rosén, 1997), so a priority cutoff selects each document with a probability
    close to the fractional part of its rate. Documents are ranked within each source and `size_class`.
    """
    with_rates = join_groups(df, plan, "origin").withColumn("rate", expr(rules.rate))
    numerator = "draw * (1 - rate % 1)"
    return with_rates.selectExpr(
        "*",
        "floor(rate) AS whole",
        "length(bin(size)) AS size_class",
        f"IF(rate % 1 = 0, NULL, floor({PRIORITY_LEVELS} * {numerator} / ({numerator} + (1 - draw) * (rate % 1)))) AS priority",
    )


def _with_copies(df: DataFrame, plan: DataFrame, rules: MixRules) -> DataFrame:
    copies = expr("int(whole + IF(priority <= cutoffs[size_class], 1, 0))")
    return _with_priorities(df, plan, rules).withColumn("copies", copies)


def _rounding_cutoffs(
    doc_stats: DataFrame, tilts: DataFrame, rules: MixRules
) -> DataFrame:
    """Return (`origin`, `cutoffs`), mapping each size class to the largest priority value that is rounded up.

    Classes are processed from longest to shortest, and each cutoff is chosen to best match the remaining word budget,
    so short documents offset the rounding error of long ones. A source has at most 32 classes of
    `PRIORITY_LEVELS` + 2 buckets.
    """
    group_keys = ["origin", "target", "size_class"]
    buckets = _with_priorities(doc_stats, tilts, rules).groupBy(*group_keys, "priority")
    buckets = buckets.agg(
        *map(
            expr,
            [
                "sum(size) AS words",
                "sum(size * whole) AS sure",
                "sum(size * rate) AS due",
            ],
        )
    )
    size_classes = buckets.groupBy(*group_keys).agg(
        expr("sum(sure) AS sure"),
        expr("bigint(round(sum(due))) AS due"),
        expr(
            "sort_array(collect_list(IF(priority IS NULL, NULL, struct(priority, words)))) AS cells"
        ),
    )
    sources = size_classes.groupBy("origin", "target").agg(
        expr(
            "sort_array(collect_list(struct(size_class, due - sure AS due, cells)), false) AS classes"
        ),
        expr("target - sum(due) AS shortfall"),
    )
    class_cutoff_sql = """aggregate(
        queue.cells,
        struct(so_far.owed + queue.due AS owed, -1L AS priority, true AS goes_on),
        (cut, cell) -> IF(
            cut.goes_on AND cut.owed > cell.words / 2,
            struct(cut.owed - cell.words AS owed, cell.priority AS priority, true AS goes_on),
            struct(cut.owed AS owed, cut.priority AS priority, false AS goes_on)
        ),
        cut -> struct(cut.owed AS owed, array_append(so_far.cuts, cut.priority) AS cuts)
    )"""
    initial_sql = "struct(shortfall AS owed, CAST(array() AS ARRAY<BIGINT>) AS cuts)"
    cutoffs_sql = (
        f"aggregate(classes, {initial_sql}, (so_far, queue) -> {class_cutoff_sql}).cuts"
    )
    return sources.selectExpr(
        "origin", f"map_from_arrays(classes.size_class, {cutoffs_sql}) AS cutoffs"
    )
