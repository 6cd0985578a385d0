"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue that holds its documents once per epoch, reshuffled every epoch. A copy's
*finish time* is its source's cumulative word count, including that copy, divided by the source's
weight. Merging the queues by finish time keeps every prefix of the stream at the target weights,
and an exhausted source's share is redistributed to the others. The mix is the stream truncated at
the budget.

Uses only built-in Spark expressions; no Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from windrow.llm.runtime import stage
from windrow.llm.words import count_words
from windrow.operators.skew import salted_join


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    Attributes:
        weights: A mapping from source name to weight; unlisted sources are excluded.
            Alternatively, a sequence of weights assigned round-robin to the sources in code point
            order, with the null source last.
        budget: Word budget of the mix, as a multiple of the total word count of all documents.
        epochs: Maximum number of times a document can be sampled.
        seed: Random seed for the document order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and an epoch"
            )


@dataclass(frozen=True)
class Mix:
    """The result of :func:`plan_mix`. Its tables join on ``queue``, a struct of the source."""

    _docs: DataFrame
    _sized: DataFrame
    _sources: DataFrame
    _stream: DataFrame
    _seed: int

    def schedule(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``epoch``, ``size`` and ``finish`` for each sampled copy.

        ``start`` is the copy's word offset in the stream and defines the training order.
        """
        start = (col("running") - col("size")).alias("start")
        return self._stream.select(
            "doc_id", "queue.source", "epoch", "size", "finish", start
        )

    def report(self) -> DataFrame:
        """Return per-document ``size``, ``source_size``, ``target``, ``taken`` and ``copies``."""
        joined_df = salted_join(
            self._sized, self._sources, ["queue"], spread_by=["identity"]
        )
        copies = self._copies()
        taken = (copies * col("size")).alias("taken")
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken,
            copies.alias("copies"),
            "queue.source",
        )

    def documents(self) -> DataFrame:
        """Return each input row, with all its columns, once per sampled copy.

        A row's copy count is derived from its source's cutoff alone, so no text is shuffled as
        long as the sources table is small enough for Spark to broadcast.
        """
        keyed_df = self._docs.select(
            *_source_key_and_identity(), struct("*").alias("row")
        )
        explode_copies = explode(array_repeat(lit(0), self._copies()))
        return (
            keyed_df.join(self._sources, "queue")
            .select("row", explode_copies)
            .select("row.*")
        )

    def _copies(self) -> Column:
        """Count one copy per full epoch, plus one if the row is within the last epoch's cutoff."""
        cutoff = col("cutoff")
        in_last_epoch = _sampling_hash(self._seed, cutoff["epoch"]) <= cutoff["draw"]
        return coalesce(cutoff["epoch"] + in_last_epoch.cast("int"), lit(0))


def plan_mix(docs: DataFrame, recipe: Recipe) -> Mix:
    """Plan a mix of (``doc_id``, ``text``, ``source``) rows, measuring size in words.

    A source's ``target`` is its weighted share of the budget, capped at ``epochs`` times its size,
    with the excess redistributed to the other sources. Documents are never split, so a source can
    miss its target by about one document.

    Null or blank text has size 0, and a null source is treated as its own source. Documents are
    ordered by a hash of id and text, so results are deterministic and null ids are safe. Rows in a
    source with the same id and text are scheduled as one entry and sampled equally often. Empty
    input produces empty output.
    """
    size = count_words(col("text")).alias("size")
    sizes_df = stage(docs.select("doc_id", *_source_key_and_identity(), size), "sizes")
    sources_df = stage(_compute_source_targets(sizes_df, recipe), "targets")

    entries_df = (
        sizes_df.groupBy("queue", "doc_id", "identity")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), lit(recipe.epochs - 1))))
        .withColumn("draw", _sampling_hash(recipe.seed, col("epoch")))
        .drop("identity")
    )
    cumulative_df = _with_running_size(entries_df, col("queue"), ["epoch", "draw"])
    finish_times_df = cumulative_df.join(
        sources_df.filter(col("weight") > 0), "queue"
    ).select(
        *entries_df.columns, (col("running") / col("weight")).alias("finish"), "budget"
    )
    merged_df = _with_running_size(
        finish_times_df, lit(0), ["finish", "queue", "epoch", "draw"]
    )
    stream_df = merged_df.filter(col("running") <= col("budget"))

    cutoffs_df = stream_df.groupBy("queue").agg(
        F.max(struct("epoch", "draw")).alias("cutoff")
    )
    sources_df = stage(sources_df.join(cutoffs_df, "queue", "left"), "cutoffs")
    return Mix(docs, sizes_df, sources_df, stream_df, recipe.seed)


def _source_key_and_identity() -> tuple[Column, Column]:
    """Return the source join key, wrapped in a struct to be null-safe, and the document hash."""
    return struct("source").alias("queue"), xxhash64("doc_id", "text").alias("identity")


def _sampling_hash(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, "identity")


def _compute_source_targets(sizes_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's ``weight`` and ``target``. Windows only process one row per source."""
    sources_df = sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    global_window = Window.partitionBy(lit(0))
    weight = col("weight")
    capacity = col("source_size") * float(recipe.epochs)
    sources_df = sources_df.withColumns(
        {
            "weight": _source_weight(recipe.weights).cast("double"),
            "budget": F.sum("source_size").over(global_window) * float(recipe.budget),
        }
    )
    # Water-filling: sources are exhausted in order of capacity / weight. Each row computes the
    # level (words per unit weight) assuming all preceding sources are exhausted. A wrong
    # assumption underestimates the level, so the maximum is the true one.
    exhaustion_order = global_window.orderBy(try_divide(capacity, weight), "queue")
    preceding = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    used_budget = coalesce(F.sum(when(weight > 0, capacity)).over(preceding), lit(0.0))
    used_weight = coalesce(F.sum(weight).over(preceding), lit(0.0))
    level = try_divide(
        col("budget") - used_budget, F.sum(weight).over(global_window) - used_weight
    )
    share = coalesce(weight * F.max("level").over(global_window), lit(0.0))
    return sources_df.withColumn("level", level).select(
        *sources_df.columns, least(capacity, share).alias("target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("queue.source")
    if isinstance(weights, Mapping):
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return coalesce(*cases, lit(0.0))
    index = (
        row_number().over(Window.partitionBy(lit(0)).orderBy(source.asc_nulls_last()))
        - 1
    )
    return lit([float(weight) for weight in weights])[index % len(weights)]


def _with_running_size(
    df: DataFrame, group_key: Column, order_by: list[str]
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``size`` per ``group_key``, ordered by ``order_by``.

    Rows are range-partitioned, so a skewed group is spread over partitions in proportion to its
    size. Each partition is summed independently, and only the partition totals are accumulated
    sequentially.
    """
    ranged_df = df.withColumn("group", group_key).repartitionByRange("group", *order_by)
    ranged_df = stage(ranged_df.withColumn("range", spark_partition_id()), "ranges")
    totals_df = ranged_df.groupBy("group", "range").agg(F.sum("size").alias("total"))
    group_window = Window.partitionBy("group").orderBy("range")
    offset = (F.sum("total").over(group_window) - col("total")).alias("before")
    range_window = Window.partitionBy("group", "range").orderBy(*order_by)
    local_sum = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = ranged_df.join(
        totals_df.select("group", "range", offset), ["group", "range"]
    )
    return joined_df.select(*df.columns, (col("before") + local_sum).alias("running"))
