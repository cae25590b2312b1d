"""Detect documents that contain a benchmark item, even with its passages reordered or some words changed.

A seed is a word n-gram of the minimum tile length. A single scan extracts the spans of each document whose seeds
pass a bitset filter built from the benchmark. Those seeds are joined to the item seeds, and greedy string tiling
runs on each pair that could reach the coverage threshold. The corpus is never shuffled, and only the bounded-size
filter is broadcast.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import (
    KEY_TYPE,
    document_key,
    pack_rows_with_key,
    text_or_empty,
    workspace,
)
from kerbstone.llm.string_tiling import find_greedy_tiles
from kerbstone.llm.words import to_list_array, split_lowercase_words, iter_chunks
from kerbstone.operators.joins import attach, broadcast_if_small, matching
from kerbstone.operators.tiling import plan_salt_grids, tiled_join
from kerbstone.storage.scratch import ScratchSpace, materialise

MIN_TILE_LENGTH = 5
MIN_COVERAGE = 0.5

# Once the filter reaches this cap, a larger benchmark only sends more false positives to the join.
MAX_FILTER_BITS = 1 << 28
FILTER_BITS_PER_SEED = 1024
# Seeds shared by more than this many items are treated as template text.
TEMPLATE_ITEM_THRESHOLD = 8

_BYTES_PER_KEY = 128
_TILE_ARROW_TYPE = pa.struct(
    dict.fromkeys(("item_start", "doc_start", "length"), pa.int32())
)
_TILES_SPARK_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile: int = MIN_TILE_LENGTH,
) -> DataFrame:
    """Return one row per document `key` and `item_id` with `coverage` >= `min_coverage`, including its `tiles`.

    Coverage is the fraction of the item's words covered by tiles: non-overlapping matches of at least `min_tile`
    consecutive words. Words are lowercase alphanumeric tokens, indexed from 0. Items that are null or shorter than
    `min_tile` never match. Items with identical words are deduplicated, keeping the smallest id.
    """
    with workspace(docs.sparkSession) as scratch:
        items_df = _prepare_benchmark_items(benchmark, min_tile, scratch)
        excerpts_df = scratch.keep(
            _extract_excerpts(
                docs, _build_seed_filter(items_df), min_tile
            ).dropDuplicates(["key"])
        )
        candidates_df = _find_candidate_pairs(
            excerpts_df, items_df, min_coverage, min_tile, scratch
        )
        pairs_df = attach(
            attach(candidates_df, items_df.drop("seeds"), ["item"]),
            excerpts_df.drop("seeds"),
            ["key"],
        )
        tiles = _make_tiling_udf(min_tile)("item_words", "words", "positions").alias(
            "tiles"
        )
        tiled_df = scratch.keep(
            pairs_df.select(
                "key", "item_id", F.size("item_words").alias("n_words"), tiles
            )
        )
        coverage = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, length: acc + length
        ) / F.col("n_words")
        leaks_df = tiled_df.select(
            "key", "item_id", coverage.alias("coverage"), "tiles"
        )
        return materialise(leaks_df.filter(F.col("coverage") >= min_coverage))


def flag_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage item for each input row.

    Ties are broken by smallest item id. The item's `item_id`, `coverage` and `tiles` are null for clean documents.
    """
    best_match = F.min(
        F.struct(
            -F.col("coverage"), F.isnull("item_id"), "item_id", "coverage", "tiles"
        )
    )
    leak_summary_df = leaks_df.groupBy("key").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    joined_df = (
        docs.select(document_key())
        .join(leak_summary_df, "key", "left")
        .fillna(0, "n_items")
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return joined_df.select(
        "key.doc_id",
        is_contaminated,
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop documents that match a benchmark item."""
    contaminated_keys_df = broadcast_if_small(
        leaks_df.select("key").distinct(), leaks_df.count() * _BYTES_PER_KEY
    )
    return (
        pack_rows_with_key(docs)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_tile: int, scratch: ScratchSpace
) -> DataFrame:
    """Return distinct items that have a seed, with surrogate key `item`, `item_id`, `item_words` and `seeds`."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_lowercase_words(chunk["text"])
            row_indices, _, hashes = words.windows(min_tile)
            item_words = to_list_array(
                words.vocabulary.take(words.codes), words.offsets
            )
            seeds = to_list_array(
                hashes.view(np.int64),
                np.searchsorted(row_indices, np.arange(len(chunk) + 1)),
            )
            yield pa.record_batch(
                {"item_id": chunk["item_id"], "item_words": item_words, "seeds": seeds}
            )

    texts_df = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    item_seeds_df = texts_df.mapInArrow(
        extract_seeds, "item_id bigint, item_words array<string>, seeds array<bigint>"
    )
    distinct_items_df = (
        item_seeds_df.filter(F.size("seeds") > 0)
        .groupBy("item_words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )
    return scratch.keep(
        distinct_items_df.withColumn("item", F.monotonically_increasing_id())
    )


def _build_seed_filter(items_df: DataFrame) -> np.ndarray:
    """Build a bitset, stored as 64-bit blocks, with a bit set for every benchmark seed."""
    seeds_df = items_df.select(F.explode("seeds").alias("seed"))
    n_bits = min(
        1 << (seeds_df.count() * FILTER_BITS_PER_SEED + 64).bit_length(),
        MAX_FILTER_BITS,
    )
    bits_df = seeds_df.select(F.col("seed").bitwiseAND(n_bits - 1).alias("bit"))
    nonzero_blocks = (
        bits_df.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitset


def _extract_excerpts(
    docs: DataFrame, seed_filter: np.ndarray, min_tile: int
) -> DataFrame:
    """Extract each document's `seeds` that pass the filter, plus the `words` they cover and their `positions`.

    Documents with no hits are dropped. Every word in a tile belongs to a shared seed, so the excerpt is sufficient
    for tiling.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_chunk_excerpts(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_lowercase_words(chunk["text"])
        bitset = broadcast_filter.value
        row_indices, starts, hashes = words.windows(min_tile)
        seeds = hashes.view(np.int64)
        hits = np.flatnonzero(
            bitset[(seeds >> 6) & (len(bitset) - 1)] >> (seeds & 63) & 1
        )
        seed_offsets = np.searchsorted(row_indices[hits], np.arange(len(chunk) + 1))
        covered_indices = np.unique(
            (words.offsets[row_indices[hits]] + starts[hits])[:, None]
            + np.arange(min_tile)
        )
        offsets = np.searchsorted(covered_indices, words.offsets)
        positions = covered_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
        columns = {
            "key": chunk["key"],
            "seeds": to_list_array(seeds[hits], seed_offsets),
            "words": to_list_array(
                words.vocabulary.take(words.codes[covered_indices]), offsets
            ),
            "positions": to_list_array(positions.astype(np.int32), offsets),
        }
        return pa.record_batch(columns).filter(np.diff(offsets) > 0)

    texts_df = docs.select(document_key(), text_or_empty().alias("text"))
    schema = f"key {KEY_TYPE}, seeds array<bigint>, words array<string>, positions array<int>"
    return texts_df.mapInArrow(
        lambda batches: map(extract_chunk_excerpts, iter_chunks(batches)), schema
    )


def _find_candidate_pairs(
    excerpts_df: DataFrame,
    items_df: DataFrame,
    min_coverage: float,
    min_tile: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the (`key`, `item`) pairs whose shared seeds could reach `min_coverage`.

    Template seeds would cause a many-to-many join explosion. When they cannot reach the threshold on their own,
    they are excluded from the join and their words count as covered for every pair that shares another seed. This
    introduces no false negatives.
    """
    seeds_df = items_df.select(
        "item",
        F.size("item_words").alias("n_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    template_seeds_df = (
        seeds_df.groupBy("seed")
        .agg(F.count_distinct("item").alias("n"))
        .filter(F.col("n") > TEMPLATE_ITEM_THRESHOLD)
    )
    seed_word_positions = F.transform(
        F.collect_set("start"), lambda start: F.sequence(start, start + min_tile - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(seed_word_positions)))
    templates = matching(seeds_df, template_seeds_df, ["seed"]).groupBy(
        "item", "n_words"
    )
    templates = templates.agg(
        F.collect_set("start").alias("skipped"), n_covered.alias("credit")
    )
    skippable_templates_df = templates.filter(
        F.col("credit") / F.col("n_words") < min_coverage
    ).drop("n_words")
    is_probe = F.isnull("skipped") | ~F.array_contains("skipped", F.col("start"))
    probes_df = scratch.keep(
        seeds_df.join(skippable_templates_df, "item", "left")
        .filter(is_probe)
        .drop("skipped")
        .fillna(0, "credit")
    )

    doc_seeds_df = excerpts_df.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds_df = tiled_join(
        doc_seeds_df,
        probes_df,
        ["seed"],
        plan_salt_grids(doc_seeds_df, probes_df, ["seed"], scratch),
    )
    grouped_pairs = shared_seeds_df.groupBy("key", "item", "n_words", "credit")
    coverage_upper_bound = ((n_covered + F.col("credit")) / F.col("n_words")).alias(
        "reachable"
    )
    return (
        grouped_pairs.agg(coverage_upper_bound)
        .filter(F.col("reachable") >= min_coverage)
        .select("key", "item")
    )


def _make_tiling_udf(min_tile: int) -> Callable[..., Column]:
    """Build an Arrow UDF that runs greedy string tiling on an item's words and an excerpt's words and positions."""

    def tile_pair(
        item_words: list[str], words: list[str], positions: list[int]
    ) -> list[tuple[int, int, int]]:
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt_words = np.insert(np.array(words, object), gaps, None)
        doc_positions = np.insert(positions, gaps, -1)
        return [
            (item_start, doc_positions[excerpt_start], length)
            for item_start, excerpt_start, length in sorted(
                find_greedy_tiles(item_words, excerpt_words, min_tile)
            )
        ]

    @F.arrow_udf(_TILES_SPARK_TYPE)
    def tile_batch(
        item_words: pa.Array, words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        pairs = zip(item_words, words, positions, strict=True)
        return pa.array(
            [tile_pair(*(value.as_py() for value in pair)) for pair in pairs],
            pa.list_(_TILE_ARROW_TYPE),
        )

    return tile_batch
