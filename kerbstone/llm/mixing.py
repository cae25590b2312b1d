"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the source's
cumulative size up to that document, divided by the source's target. Sorting by finish time interleaves the sources
proportionally, and the mix is the prefix of that order that fills the budget. The sort carries sizes, not text.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import total
from kerbstone.llm.documents import (
    KEY_TYPE,
    count_words,
    document_key,
    pack_rows_with_key,
    hint_shuffle_join,
    normalise_whitespace,
    text_or_empty,
    workspace,
)
from kerbstone.llm.skew import skew_aware_lookup, with_exclusive_prefix_sum
from kerbstone.operators.joins import attach
from kerbstone.operators.numbering import number_rows
from kerbstone.session import create_small_dataframe
from kerbstone.storage.scratch import ScratchSpace, materialise

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    `sources` has one row per `source`, with its `n_rows`, `source_size`, `weight` and `target`. `rows` has the
    `row_id`, `key`, `source` and `size` of every input row. `draws` has one row each time an input row is sampled,
    with its 1-based `epoch` and its `mix_offset`, the total size of all earlier draws.
    """

    sources: DataFrame
    rows: DataFrame
    draws: DataFrame

    def shares(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (total sampled size) and `source` per input row."""
        sampled_sizes = self.draws.groupBy("row_id").agg(F.sum("size").alias("taken"))
        joined = skew_aware_lookup(self.rows, self.sources, ["source"], "n_rows").join(
            sampled_sizes, "row_id", "left"
        )
        return joined.fillna(0, "taken").select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of the plan's input in training order, adding or overwriting `epoch` and `mix_offset`."""
        distinct_docs = (
            pack_rows_with_key(docs)
            .select(_row_identity("row.source"), "row")
            .dropDuplicates(["identity"])
        )
        sampled_docs = self.draws.select(
            _row_identity("source"), "epoch", "mix_offset"
        ).join(hint_shuffle_join(distinct_docs), "identity")
        row = (
            F.col("row")
            .withField("epoch", F.col("epoch"))
            .withField("mix_offset", F.col("mix_offset"))
        )
        return (
            sampled_docs.orderBy("mix_offset").select(row.alias("row")).select("row.*")
        )


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Sources missing from `weights` are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = create_small_dataframe(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return attach(sources, weight_lookup, ["source"]).fillna(0.0, "weight")

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, "rank", [F.isnull("source"), "source"], start=0)
        weight = F.lit(list(map(float, weights)))[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_ratio: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents that is `budget_ratio` times the size of the corpus.

    `size` defaults to the word count. Each document is sampled at most `max_epochs` times; any resulting shortfall in
    a source is redistributed to the others by weight. A null source is treated as a regular source, duplicate rows
    are separate documents, and rows with a zero or null size are never sampled. Ties in finish time are broken by
    source. The result is deterministic for the same rows and seed, regardless of partitioning.
    """
    size = (
        count_words(normalise_whitespace(text_or_empty()))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    doc_sizes = docs.select(
        document_key(),
        F.col("source").cast("string"),
        size.cast("bigint").alias("size"),
    )
    with workspace(docs.sparkSession) as scratch:
        rows = materialise(
            doc_sizes.withColumn("row_id", F.monotonically_increasing_id())
        )
        source_sizes = rows.groupBy("source").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
        )
        weighted_sources = scratch.keep(weighting(source_sizes))
        budget = budget_ratio * weighted_sources.agg(total("source_size")).first()[0]
        sources = materialise(_allocate_budget(weighted_sources, budget, max_epochs))

        queued = _with_finish_times(rows, sources, max_epochs, seed, scratch)
        scheduled = with_exclusive_prefix_sum(
            queued, "mix_offset", "size", ["finish_time", "source"], scratch
        )
        # Include the document that crosses the budget if doing so brings the total size closer to the budget.
        draws = scheduled.filter(F.col("mix_offset") + F.col("size") / 2 <= budget)
        return MixPlan(sources, rows, materialise(draws))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Set each `target` by water-filling: raise the size per unit weight until unexhausted sources fill the budget."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * level)
        exhausted_size, active_weight = sources.agg(
            total(F.when(is_exhausted, capacity)), total(F.when(~is_exhausted, weight))
        ).first()
        if (
            not active_weight
            or (next_level := (budget - exhausted_size) / active_weight) <= level
        ):
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * level)
            )
        level = next_level


def _with_finish_times(
    rows: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    seed: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute `finish_time` per row and epoch. One global range sort spreads large sources across tasks to avoid skew."""
    epoch_rows = rows.filter(F.col("size") > 0).withColumn(
        "epoch", F.explode(F.lit(list(range(1, max_epochs + 1))))
    )
    sort_keys = ["source", "epoch", F.xxhash64("key", "epoch", F.lit(seed)), "key"]
    row_offsets = with_exclusive_prefix_sum(
        epoch_rows, "ahead", "size", sort_keys, scratch
    )
    source_offsets = scratch.keep(
        with_exclusive_prefix_sum(
            sources, "earlier_sources", "source_size", ["source"], scratch
        )
    )
    cumulative_size = (
        F.col("ahead") + F.col("size") - F.col("earlier_sources") * max_epochs
    )
    eligible_rows = skew_aware_lookup(
        row_offsets, source_offsets, ["source"], "n_rows"
    ).filter(F.col("target") > 0)
    return eligible_rows.select(
        *epoch_rows.columns, (cumulative_size / F.col("target")).alias("finish_time")
    )


def _row_identity(source_col: str) -> Column:
    return (
        F.struct("key", source_col)
        .cast(f"struct<key: {KEY_TYPE}, source: string>")
        .alias("identity")
    )
