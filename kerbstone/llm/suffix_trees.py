"""A word-level generalised suffix tree over passages, built in partitions that fit in memory.

Suffixes are partitioned by variable-length prefixes, which are extended wherever a partition is too large, and
small partitions are packed into groups (Mansour et al., "ERa", 2011). Each group builds its subtrees top-down (Tata,
Hankins and Patel, "Practical suffix tree construction", 2004). An internal node whose depth is the minimum repeat
length represents a repeat, and its leaves are the occurrences. Construction stops at that depth: a longer repeat
appears as leaves of such nodes at consecutive positions, which are merged into the maximal repeat.

Before the suffixes are shuffled, similar passages are co-located and each chunk builds a local tree. This acts as
a map-side combine: only the earliest copy of a frequent passage needs to be shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import total
from kerbstone.llm.documents import KEY_TYPE
from kerbstone.llm.words import (
    to_list_array,
    iter_chunks,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_offsets,
    split_words,
)
from kerbstone.operators.joins import attach, broadcast_if_small
from kerbstone.operators.snapshots import union_all
from kerbstone.storage.scratch import ScratchSpace

SUFFIXES_PER_GROUP = 100_000
# Partitions are capped at the group size divided by this, so hashing them to groups gives roughly balanced groups.
PARTITIONS_PER_GROUP = 4

_SAMPLES_PER_PARTITION = 200
_ROW_BYTES = 32


def find_maximal_repeats(
    passages: DataFrame,
    depth: int,
    scratch: ScratchSpace,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return, per `key`, the `spans` covered by runs of `depth` words that also occur in a document with a smaller id.

    Each passage has its document's `key`, its `start` position in that document, a `text` of at least `depth`
    words, and a hash `kin` that similar passages tend to share.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_chunk_repeats(chunk, depth) for chunk in iter_chunks(batches))

    schema = f"key {KEY_TYPE}, start int, words string, open_shifts array<int>, starts array<int>, ends array<int>"
    combined = scratch.keep(passages.orderBy("kin", "key").mapInArrow(combine, schema))
    unresolved_passages = combined.filter(F.isnotnull("words"))
    n_suffixes = unresolved_passages.agg(total(F.size("open_shifts"))).first()[0]
    suffixes = partition_by_prefix(
        unresolved_passages,
        depth,
        max(suffixes_per_group // PARTITIONS_PER_GROUP, 1),
        scratch,
    )

    # A prefix that is still hot at full depth cannot be extended, so its leaves are spread across all groups.
    partition_key = F.coalesce("prefix", F.xxhash64("key", "start"))
    group_id = F.pmod(
        partition_key, F.lit(max(math.ceil(n_suffixes / suffixes_per_group), 1))
    ).alias("group")
    groups = suffixes.select(
        group_id, "key", "start", "suffix", F.isnull("prefix").alias("is_scattered")
    ).groupBy("group")
    leaves = groups.applyInArrow(
        lambda group: _find_group_repeats(group, depth),
        f"key {KEY_TYPE}, start int, open_node string",
    )
    leaves = scratch.keep(
        leaves.groupBy("key", "open_node").agg(F.collect_list("start").alias("starts"))
    )
    unresolved_leaves = leaves.filter(F.isnotnull("open_node"))
    nodes = unresolved_leaves.groupBy("open_node").agg(
        F.min("key.doc_id").alias("first_id")
    )
    cross_group_repeats = attach(unresolved_leaves, nodes, ["open_node"]).filter(
        F.col("key.doc_id") > F.col("first_id")
    )

    ends = F.transform("starts", lambda start: start + depth).alias("ends")
    repeat_dfs = [
        df.select("key", "starts", ends)
        for df in (leaves.filter(F.isnull("open_node")), cross_group_repeats)
    ]
    return _merge_spans(
        union_all(
            [
                *repeat_dfs,
                combined.filter(F.size("starts") > 0).select("key", "starts", "ends"),
            ]
        )
    )


def partition_by_prefix(
    passages: DataFrame, depth: int, max_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each `suffix`, truncated to `depth` words, with the hash of its shortest non-hot `prefix` (null if none).

    Suffixes start at the `open_shifts` offsets into a passage's single-spaced `words`. Prefixes have 1, 2, 4, ...
    words, and are hot if more than about `max_size` suffixes share them. Their frequencies are estimated from a
    sample, as in range partitioning. The estimates only affect which partition a suffix is assigned to.
    """
    prefix_lengths = [
        min(1 << level, depth) for level in range((depth - 1).bit_length() + 1)
    ]
    words = F.split("words", " ")
    slice_start = F.col("shift") + 1
    hashed = passages.withColumns(
        {"words": words, "hashes": F.transform(words, lambda word: F.xxhash64(word))}
    )
    suffixes = hashed.select(
        "key", "start", "words", "hashes", F.explode("open_shifts").alias("shift")
    ).select(
        "key",
        (F.col("start") + F.col("shift")).alias("start"),
        F.array_join(F.slice("words", slice_start, depth), " ").alias("suffix"),
        F.array(
            *(
                F.xxhash64(F.slice("hashes", slice_start, length))
                for length in prefix_lengths
            )
        ).alias("prefixes"),
    )

    stride = max(max_size // _SAMPLES_PER_PARTITION, 1)
    sampled = suffixes.filter(F.xxhash64("key", "start") % stride == 0).select(
        F.explode("prefixes").alias("prefix")
    )
    prefix_counts = sampled.groupBy("prefix").count()
    hot_prefixes, n_hot = scratch.keep_counted(
        prefix_counts.filter(F.col("count") * stride > max_size).drop("count")
    )

    flagged = suffixes
    for level in range(len(prefix_lengths)):
        hot_lookup = broadcast_if_small(
            hot_prefixes.select(F.col("prefix").alias(f"full_{level}")),
            n_hot * _ROW_BYTES,
        )
        flagged = flagged.join(
            hot_lookup, F.col("prefixes")[level] == F.col(f"full_{level}"), "left"
        )
    non_hot_prefixes = (
        F.when(F.isnull(f"full_{level}"), F.col("prefixes")[level])
        for level in range(len(prefix_lengths))
    )
    return flagged.select(
        "key", "start", "suffix", F.coalesce(*non_hot_prefixes).alias("prefix")
    )


def flag_repeated_suffixes(
    codes: np.ndarray, suffix_starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first `depth` words match a suffix with a smaller document id.

    Builds the tree of the suffixes at `suffix_starts` in `codes`, level by level down to `depth`. A branch is
    pruned as soon as all its leaves belong to one document.
    """
    vocab_size = int(codes.max()) + 1
    leaves, nodes, min_ids = (
        np.arange(len(suffix_starts)),
        np.zeros(len(suffix_starts), np.int64),
        doc_ids.min(keepdims=True),
    )
    for level in range(depth):
        edges = nodes * vocab_size + codes[suffix_starts[leaves] + level]
        order = np.argsort(edges, kind="stable")
        leaves, child_offsets = leaves[order], run_offsets(edges[order])
        min_ids, max_ids = (
            ufunc.reduceat(doc_ids[leaves], child_offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        nodes = counts_to_group_ids(np.diff(child_offsets))
        is_shared = (min_ids < max_ids)[nodes]
        leaves, nodes = leaves[is_shared], nodes[is_shared]
    is_repeat = np.zeros(len(suffix_starts), bool)
    is_repeat[leaves] = doc_ids[leaves] > min_ids[nodes]
    return is_repeat


def _find_chunk_repeats(chunk: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return, per passage, the starts and ends of repeats within the chunk and the suffixes still unresolved."""
    words = split_words(chunk["text"])
    n_suffixes = words.counts - depth + 1
    bounds = np.arange(len(chunk) + 1)
    passage_ids = counts_to_group_ids(n_suffixes)
    shifts = concat_ranges(np.zeros_like(n_suffixes), n_suffixes).astype(np.int32)
    doc_ids = chunk["key"].field("doc_id").to_numpy()[passage_ids]
    is_repeat = flag_repeated_suffixes(
        words.codes, words.offsets[passage_ids] + shifts, doc_ids, depth
    )

    run_bounds = run_offsets(passage_ids * 2 + is_repeat)
    positions = chunk["start"].to_numpy()[passage_ids] + shifts
    first_indices, last_indices = (
        indices[is_repeat[run_bounds[:-1]]]
        for indices in (run_bounds[:-1], run_bounds[1:] - 1)
    )
    repeat_offsets = np.searchsorted(passage_ids[first_indices], bounds)
    unresolved_offsets = np.searchsorted(passage_ids[~is_repeat], bounds)
    n_output_words = words.counts * (np.diff(unresolved_offsets) > 0)
    output_words = to_list_array(
        words.vocabulary.take(
            words.codes[concat_ranges(words.offsets[:-1], n_output_words)]
        ),
        counts_to_offsets(n_output_words),
    )
    columns = {
        "words": pc.if_else(
            n_output_words > 0, pc.binary_join(output_words, " "), None
        ),
        "open_shifts": to_list_array(shifts[~is_repeat], unresolved_offsets),
        "starts": to_list_array(positions[first_indices], repeat_offsets),
        "ends": to_list_array(positions[last_indices] + depth, repeat_offsets),
    }
    return pa.record_batch({"key": chunk["key"], "start": chunk["start"], **columns})


def _find_group_repeats(group: pa.Table, depth: int) -> pa.Table:
    """Return leaves that repeat an earlier document, plus those needing a cross-group check (`open_node` is set)."""
    codes = split_words(group["suffix"].combine_chunks()).codes
    doc_ids = group["key"].combine_chunks().field("doc_id").to_numpy()
    is_repeat = flag_repeated_suffixes(
        codes, np.arange(0, len(codes), depth), doc_ids, depth
    )
    leaves = group.select(["key", "start"]).append_column(
        "open_node", pc.if_else(is_repeat, None, group["suffix"])
    )
    return leaves.filter(is_repeat | group["is_scattered"].to_numpy())


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """

    def is_gap(end: Column, next_start: Column) -> Column:
        return F.coalesce(next_start > end, F.lit(True))

    merged_starts = F.filter(
        "starts", lambda start, i: is_gap(F.get("ends", i - 1), start)
    )
    merged_ends = F.filter("ends", lambda end, i: is_gap(end, F.get("starts", i + 1)))
    spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    sorted_bounds = (
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in ("starts", "ends")
    )
    return (
        repeats.groupBy("key").agg(*sorted_bounds).select("key", spans.alias("spans"))
    )
