"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count, including that document, divided by the source's target. The mix
takes documents in finish time order up to the budget, so any contiguous range has the target
proportions (Demers, Keshav and Shenker, 1989). Both running sums are computed over range
partitions of narrow rows, so even a very large source is not processed by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.columns import array_literal
from civicdesk.llm.common.documents import (
    KEY_TYPE,
    document_key,
    deduplicate_by_key,
    settle,
    unique_column_name,
    text_or_empty,
)
from civicdesk.llm.common.expressions import count_words
from civicdesk.operators.joins import salted_join

# Weights by source name, or a sequence assigned round-robin to sources sorted by name, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

_ENTRY_TYPE = (
    f"struct<doc: {KEY_TYPE}, queue: struct<unnamed: boolean, source: string>>"
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in ``docs``."""

    docs: DataFrame
    rows: DataFrame
    sources: DataFrame
    takes: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        sampled_words = self.takes.groupBy("row").agg(F.sum("size").alias("taken"))
        rows = salted_join(self.rows, self.sources, ["queue"], "row").join(
            sampled_words, "row", "left"
        )
        return rows.fillna({"taken": 0}).select(
            "doc.doc_id", "size", "source_size", "target", "taken", "queue.source"
        )

    def documents(self) -> DataFrame:
        """Return one row per sample in mix order, with its ``epoch`` and ``word_offset``."""
        key_col = unique_column_name(self.docs, "doc")
        sample_col = unique_column_name(self.docs, "take")
        keyed = self.docs.withColumn(
            key_col, F.struct(document_key(), _queue_key()).cast(_ENTRY_TYPE)
        )
        samples = self.takes.select(
            F.struct("doc", "queue").cast(_ENTRY_TYPE).alias(key_col),
            F.struct("epoch", "word_offset").alias(sample_col),
        )
        return (
            deduplicate_by_key(keyed, key_col)
            .join(samples, key_col)
            .withColumns(
                {name: F.col(sample_col)[name] for name in ("epoch", "word_offset")}
            )
            .drop(key_col, sample_col)
            .orderBy("word_offset")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` of the words in ``docs``, which needs a ``source`` column.

    The budget is allocated by weight, with each source capped at ``max_epochs`` times its size and
    the excess redistributed. Null counts as a source, and sources missing from a weight mapping get
    weight 0. Documents are sampled whole and the budget is never exceeded, so a source can miss its
    target by about one document. Documents without words are skipped. Duplicate rows are queued
    independently. Ties in finish time are broken by source name. The result is deterministic for
    the same rows and ``seed``.
    """
    rows = settle(
        docs.select(
            document_key(),
            _queue_key(),
            count_words(text_or_empty()).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    source_sizes = settle(rows.groupBy("queue").agg(F.sum("size").alias("source_size")))
    ranked = _with_running_sums(
        source_sizes, ["queue"], rank=F.lit(1), through=F.col("source_size")
    )
    sources = settle(ranked.withColumn("weight", _source_weight(weights)))
    budget = round(budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0))
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_epochs)
    )
    return MixPlan(
        docs,
        rows,
        sources,
        _select_by_fair_queueing(rows, sources, budget, max_epochs, seed),
    )


def _queue_key() -> Column:
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "queue"
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("At least one weight is needed, and none may be negative.")
    if not isinstance(weights, Mapping):
        weight_idx = ((F.col("rank") - 1) % len(values)).cast("int")
        return F.get(F.lit([float(value) for value in values]), weight_idx)
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        array_literal(named_weights, "string"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    mapped_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("queue.source")), F.lit(0.0)
    )
    return F.when(F.col("queue.unnamed"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> Column:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return F.when(weight > 0, cap).otherwise(0).cast("double")
        allocation = weight * (budget - (capped_words or 0)) / uncapped_weight
        if n_capped <= prev_n_capped:
            return F.least(allocation, cap)
        is_capped = allocation > cap
        prev_n_capped = n_capped


def _select_by_fair_queueing(
    rows: DataFrame, sources: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the (row, epoch) pairs that fair queueing schedules within the budget."""
    size = F.col("size")
    entries = (
        rows.filter(size > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc"))
    )
    queued = _with_running_sums(
        entries, ["queue", "epoch", "draw", "doc", "row"], queued=size
    )
    source_running_sum = (
        F.col("queued") - (F.col("through") - F.col("source_size")) * max_epochs
    )
    active_sources = sources.filter(F.col("target") > 0)
    finish_times = salted_join(
        queued, active_sources, ["queue"], "row", measured_on=rows
    ).select(
        "doc",
        "row",
        "queue",
        "epoch",
        "size",
        (source_running_sum / F.col("target")).alias("finish"),
    )
    scheduled = _with_running_sums(finish_times, ["finish", "queue"], served=size)
    return settle(
        scheduled.filter(F.col("served") <= budget).select(
            "doc",
            "row",
            "queue",
            "epoch",
            "size",
            (F.col("served") - size).alias("word_offset"),
        )
    )


def _with_running_sums(
    df: DataFrame, order: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add an inclusive running sum of each expression. ``order`` must define a total ordering.

    Rows are range-partitioned and materialised so that the partition boundaries stay fixed.
    Each partition's offset is computed from the totals of the preceding partitions.
    """
    partitioned = settle(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )
    sums = [F.sum(expr).alias(name) for name, expr in exprs.items()]
    totals = {
        row["block"]: row for row in partitioned.groupBy("block").agg(*sums).collect()
    }
    window = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_sum(name: str) -> Column:
        preceding_totals = (
            totals[n][name] if n in totals else 0 for n in range(max(totals, default=0))
        )
        offsets = array_literal(accumulate(preceding_totals, initial=0), "bigint")
        return F.get(offsets, "block") + F.sum(exprs[name]).over(window)

    return partitioned.withColumns({name: running_sum(name) for name in exprs}).drop(
        "block"
    )
