"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its source's queue, including the document, divided by the source's target.
Sorting by finish time interleaves the queues so that every prefix of the mix has the target
proportions. The mix ends when the budget is exhausted.

Running totals are computed over range partitions, so even a large source is spread across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    key_columns,
    select_keyed_rows,
)
from gridloom.llm.skew import with_running_totals
from gridloom.operators.partitioning import join_skewed
from gridloom.scratch import Store, compact_for_write, materialize, temporary_tables


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, weights
    are assigned round-robin to the sources in code point order, nulls last. The budget is
    ``budget_ratio`` times the total document size. A document is used at most ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_ratio: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget_ratio < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget of 0 or more, and an epoch"
            )


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def _source_weight(settings: MixSettings) -> Column:
    if isinstance(settings.weights, Mapping):
        return F.coalesce(
            *(
                F.when(F.col("source").eqNullSafe(source), float(weight))
                for source, weight in settings.weights.items()
            ),
            F.lit(0.0),
        )
    weight_array = F.array(*(F.lit(float(weight)) for weight in settings.weights))
    return F.get(
        weight_array, ((F.col("queue") - 1) % len(settings.weights)).cast("int")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the shortfall of exhausted sources."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = (weight > 0) & (weight * size_per_weight >= capacity)
        n_exhausted, exhausted_size, active_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if n_exhausted <= prev_n_exhausted or not active_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, capacity)
            )
        size_per_weight = (budget - (exhausted_size or 0)) / active_weight
        prev_n_exhausted = n_exhausted


def _compute_source_stats(
    doc_sizes: DataFrame, settings: MixSettings, store: Store
) -> DataFrame:
    """Compute each source's ``queue`` number, size, weight and running total ``sizes_so_far``."""
    sources = doc_sizes.groupBy("unnamed", "name").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    numbered = with_running_totals(
        sources, ["unnamed", "name"], store, queue="1", sizes_so_far="source_size"
    )
    with_source = numbered.withColumn(
        "source", F.when(~F.col("unnamed"), F.col("name"))
    )
    return store(with_source.withColumn("weight", _source_weight(settings)))


def assign_mix_positions(
    docs: DataFrame, settings: MixSettings, size: Column | None = None
) -> DataFrame:
    """Return one row per input row and ``epoch``, with a ``position`` if selected for the mix.

    The position is the total size of all preceding rows in the mix. ``size`` defaults to the word
    count; a token count column also works. Ties in finish time are broken by source (code point
    order, nulls last), then by order within that source's queue.
    """
    size = word_count(F.col("text")) if size is None else size
    with temporary_tables(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(
                "doc_id",
                *key_columns("source"),
                # Only distinguishes otherwise identical rows, so it affects nothing else.
                F.monotonically_increasing_id().alias("serial"),
                F.col("source").isNull().alias("unnamed"),
                F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            )
        )
        sources = _compute_source_stats(doc_sizes, settings, store)
        budget = settings.budget_ratio * (
            sources.agg(F.sum("source_size")).first()[0] or 0
        )
        sources = _with_targets(sources, budget, settings.max_epochs)

        entries = (
            join_skewed(doc_sizes, sources, ["unnamed", "name"], ["serial"])
            .drop("unnamed", "name", "n_rows", "weight")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
            )
            .withColumn("draw", F.xxhash64(*KEY_COLUMNS, "epoch", F.lit(settings.seed)))
        )
        queue_order = ["queue", "epoch", "draw", *KEY_COLUMNS, "serial"]
        with_queue_totals = with_running_totals(
            entries, queue_order, store, queued="size"
        )
        queue_offset = (
            F.col("sizes_so_far") - F.col("source_size")
        ) * settings.max_epochs
        finish_time = F.try_divide(F.col("queued") - queue_offset, F.col("target"))
        with_finish_time = with_queue_totals.withColumn("finish", finish_time).drop(
            "queued", "sizes_so_far"
        )

        with_mix_totals = with_running_totals(
            with_finish_time,
            ["finish", *queue_order],
            store,
            served="if(target > 0, size, 0)",
        )
        is_selected = (
            (F.col("target") > 0) & (F.col("size") > 0) & (F.col("served") <= budget)
        )
        with_position = with_mix_totals.withColumn(
            "position", F.when(is_selected, F.col("served") - F.col("size"))
        )
        return materialize(
            compact_for_write(with_position.drop("queue", "draw", "served"))
        )


def compute_mix_shares(
    docs: DataFrame, settings: MixSettings, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source`` for each input row.

    ``target`` is the source's target size, and ``taken`` is the size the row contributes to the mix
    across all epochs. A null source is treated as its own source, null text has size 0, and rows of
    size 0 are never selected. Duplicate rows count separately, and texts are never split, however
    long. See ``assign_mix_positions`` for tie-breaking. Other columns are ignored, and empty input
    returns no rows.
    """
    columns = ["doc_id", "size", "source_size", "target"]
    by_row = assign_mix_positions(docs, settings, size).groupBy(
        "serial", "source", *columns
    )
    selected_size = (F.count("position") * F.col("size")).alias("taken")
    return by_row.agg(selected_size).select(*columns, "taken", "source")


def build_ordered_mix(
    docs: DataFrame, settings: MixSettings, size: Column | None = None
) -> DataFrame:
    """Return the mix, range-sorted by position, with one row each time a document is selected.

    Rows with the same ``doc_id``, ``text`` and ``source`` count separately, but their other columns
    come from an arbitrary one of them. See ``compute_mix_shares`` for null handling.
    """
    selected = (
        assign_mix_positions(docs, settings, size)
        .filter("position IS NOT NULL")
        .select(*KEY_COLUMNS, "position")
    )
    rows = select_keyed_rows(docs, "source").dropDuplicates(KEY_COLUMNS)
    return selected.join(rows, KEY_COLUMNS).orderBy("position").select("row.*")
