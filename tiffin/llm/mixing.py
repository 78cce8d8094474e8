"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count divided by the source's target. Sorting by finish time keeps the
sources in proportion over any contiguous range of the mix, which is truncated at the word budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.words import word_count
from tiffin.operators.joins import lookup
from tiffin.operators.ordered import with_sliced_preceding_aggregate, with_row_index
from tiffin.storage.folders import materialize

# Wrap the join keys in structs to make joins on source and id null-safe.
_QUEUE_KEY_EXPR = "struct(source) AS queue"
_ENTRY_KEY_EXPR = "struct(source, doc_id) AS entry"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)`` rows by assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = materialize(docs.select("source").distinct())
    ranked = with_row_index(sources, [asc_nulls_last("source")], "rank")
    weights = lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[col("rank") % len(cycle)].alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity."""
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = scale * weight >= capacity
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - allocated) / uncapped_weight) <= scale
        ):
            return sources.withColumn(
                "target", least(capacity.cast("double"), scale * weight)
            )
        scale = next_scale


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    ``entries`` holds each document's size along with its source's size and target. ``schedule`` has
    one row per sampled copy of a document, with its zero-based ``epoch`` and its word offset in the
    mix as ``position``.
    """

    entries: DataFrame
    schedule: DataFrame

    def account(self) -> DataFrame:
        """Report each document's ``size``, source size and ``target``, and words ``taken``."""
        copy_counts = self.schedule.groupBy("entry").agg(count("*").alias("copies"))
        return self.entries.join(copy_counts, "entry", "left").selectExpr(
            "entry.doc_id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(copies, 0) * size AS taken",
            "entry.source AS source",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled rows of ``docs`` in mix order, once per sampled copy.

        Adds ``epoch`` and ``position``, replacing any existing columns with those names.
        """
        occurrences = self.schedule.groupBy("entry").agg(
            collect_list(struct("epoch", "position")).alias("turns")
        )
        rows = docs.drop("epoch", "position").selectExpr(
            _ENTRY_KEY_EXPR, "struct(*) AS row"
        )
        sampled = rows.join(occurrences.hint("shuffle_hash"), "entry").select(
            "row.*", inline("turns")
        )
        return sampled.orderBy("position")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, source, text)`` rows from the given ``(source, weight)`` rows.

    The budget is ``budget_share`` of the total word count and is never exceeded. Documents are
    sampled at most ``max_epochs`` times and never truncated, so a source undershoots its target by
    less than one document. Ordering depends only on the ids and ``seed``; ties in finish time are
    broken by source and id. Both running totals are range-partitioned, so sources can be any size.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and empty texts have size 0 and are skipped. Rows
    with the same source and id, including nulls, count as one document with their combined size.
    Extra columns are ignored, and empty input produces an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    row_sizes = docs.select(
        expr(_QUEUE_KEY_EXPR), expr(_ENTRY_KEY_EXPR), word_count("text").alias("size")
    )
    doc_sizes = materialize(
        row_sizes.groupBy("queue", "entry").agg(F.sum("size").alias("size"))
    )
    valid_weights = weights.filter("weight > 0").selectExpr(
        _QUEUE_KEY_EXPR, "double(weight) AS weight"
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.join(valid_weights, "queue", "left").groupBy(
        "queue", "source_size"
    )
    sources = materialize(
        sources.agg(coalesce(F.sum("weight"), lit(0.0)).alias("weight"))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    entries = lookup(
        doc_sizes, _allocate_budget(sources, budget, max_epochs).drop("weight"), "queue"
    )

    candidates = entries.filter("size > 0 AND target > 0").select(
        "entry", "size", "target", explode(lit(list(range(max_epochs)))).alias("epoch")
    )
    candidates = candidates.withColumn("source", col("entry.source"))
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "entry"), "entry"]
    source_offsets = with_sliced_preceding_aggregate(
        candidates, ["source"], sort_keys, "sum", col("size"), "ahead"
    )
    finish_times = source_offsets.selectExpr(
        "entry", "epoch", "size", "(coalesce(ahead, 0) + size) / target AS finish"
    )
    global_offsets = with_sliced_preceding_aggregate(
        finish_times, [], ["finish", "entry", "epoch"], "sum", col("size"), "ahead"
    )
    positions = global_offsets.withColumn("position", coalesce("ahead", lit(0)))
    schedule = positions.filter(col("position") + col("size") <= budget)
    return MixPlan(entries, schedule.select("entry", "epoch", "position"))
