"""Cluster near duplicates using ProbMinHash signatures, LSH banding and exact verification.

Identical texts are collapsed into one node. Nodes that match in a band share a bucket, and two nodes in a bucket get
an edge if their exact similarity meets the threshold. Candidate pairs are never materialised as rows: nodes are
packed into size-bounded blocks, co-locating those that share a bucket, and each task verifies the candidates in a
tile of one or two blocks, skipping pairs that are already connected. Buckets that span blocks take two passes:

1. Compare every member with the bucket's leader, which resolves a group of close copies of any size in linear time.
2. Compare members still outside the bucket's largest cluster with all other members, so that no edge is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import (
    KEY_TYPE,
    document_key,
    pack_rows_with_key,
    hint_shuffle_join,
    text_or_empty,
    workspace,
)
from kerbstone.llm.probminhash import (
    compute_band_keys,
    compute_signatures,
    probability_jaccard,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from kerbstone.llm.skew import skew_aware_lookup, with_exclusive_prefix_sum
from kerbstone.llm.words import to_list_array, iter_chunks, counts_to_offsets
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import attach, null_safe_join
from kerbstone.operators.snapshots import union_all
from kerbstone.storage.scratch import ScratchSpace, materialise

BLOCK_BYTES = 2 << 20
# Fixed overhead added to each node's text size, which bounds the number of nodes in a block.
NODE_BYTES = 1024

_FLOAT_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity and LSH settings. The default bands miss 1 pair in 600 at similarity 0.8, and 1 in 8 million at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 21
    band_size: int = 6


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `key`, `doc_id`, `class_id`, `class_size` (in rows) and a `kept` flag for each input row.

    A class is a cluster of directly or transitively similar texts. The row with the smallest id provides the
    `class_id` and is flagged as `kept`, as are duplicates of that row. Words are lower-cased runs of letters and
    digits. A text shorter than one shingle matches only texts with the same words, and a text with no words matches
    only identical texts. Null is treated as empty. `block_bytes` bounds memory use and does not affect the result.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        hashed_docs = scratch.keep(_compute_lsh_buckets(texts, config))
        distinct_texts = hashed_docs.groupBy("digest").agg(
            F.min("key").alias("first"),
            F.count("*").alias("n_rows"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("buckets").alias("buckets"),
        )
        nodes = scratch.keep(
            distinct_texts.withColumn("node", F.monotonically_increasing_id())
        )
        components = _CandidateVerifier(
            texts, nodes, config, block_bytes, scratch
        ).components()
        labelled_nodes = scratch.keep(
            _with_component_label(nodes.drop("buckets"), components)
        )

        clusters = labelled_nodes.groupBy("label").agg(
            F.min("first").alias("keeper"), F.sum("n_rows").alias("class_size")
        )
        clustered_nodes = skew_aware_lookup(
            labelled_nodes.select("digest", "n_rows", "label"),
            scratch.keep(clusters),
            ["label"],
            "class_size",
        )
        members = skew_aware_lookup(
            hashed_docs.select("key", "digest"),
            scratch.keep(clustered_nodes),
            ["digest"],
            "n_rows",
        )
        class_id = F.col("keeper.doc_id").alias("class_id")
        is_canonical = (F.col("key") == F.col("keeper")).alias("kept")
        return materialise(
            members.select("key", "key.doc_id", class_id, "class_size", is_canonical)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, keeping the one with the smallest id."""
    canonical_keys = find_near_duplicates(docs, config).filter("kept").select("key")
    return (
        pack_rows_with_key(docs)
        .join(hint_shuffle_join(canonical_keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, text `digest`, `n_bytes` and LSH `buckets` (one per band, or none if it has no words)."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles = build_weighted_shingles(chunk["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingles, config.n_bands * config.band_size),
                config.n_bands,
            )
            has_words = np.diff(shingles.offsets) > 0
            buckets = to_list_array(
                band_keys[has_words].ravel(),
                counts_to_offsets(has_words * config.n_bands),
            )
            yield chunk.drop_columns("text").append_column("buckets", buckets)

    n_bytes = F.octet_length("text").cast("bigint") + NODE_BYTES
    with_metadata = texts.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "n_bytes": n_bytes}
    )
    return with_metadata.mapInArrow(
        assign_buckets,
        f"key {KEY_TYPE}, digest binary, n_bytes bigint, buckets array<bigint>",
    )


def _with_component_label(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's connected component as `label`. Isolated nodes are labelled with their own id."""
    return attach(nodes, components, ["node"]).select(
        *nodes.columns, F.coalesce("component", "node").alias("label")
    )


class _CandidateVerifier:
    """Verifies LSH candidate pairs. A `family` is a connected component of nodes linked by shared buckets."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        config: SimilarityConfig,
        block_bytes: int,
        scratch: ScratchSpace,
    ):
        self._likeness = config
        self._block_bytes = block_bytes
        self._scratch = scratch
        node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        bucket_stats = node_buckets.groupBy("bucket").agg(
            F.count("*").alias("n_nodes"), F.min("node").alias("leader")
        )
        shared_buckets = scratch.keep(bucket_stats.filter(F.col("n_nodes") > 1))
        self._members = scratch.keep(
            skew_aware_lookup(
                node_buckets, shared_buckets, ["bucket"], "n_nodes"
            ).dropna(subset="leader")
        )

        families = connected_components(
            self._members.select("node", "leader").toDF("source", "target"), scratch
        )
        candidates = nodes.join(
            families.toDF("node", "family"), "node"
        ).withColumnRenamed("first", "key")
        candidate_texts = texts.join(
            hint_shuffle_join(candidates), "key"
        ).dropDuplicates(["key"])
        self._suspects = scratch.keep(
            candidate_texts.select("node", "family", "n_bytes", "buckets", "text")
        )

    def components(self) -> DataFrame:
        """Return the `component` of every `node` that has a verified edge."""
        node_blocks = self._in_blocks(self._suspects.withColumn("label", F.col("node")))
        members = self._members.join(node_blocks, "node")
        edges = self._links(
            members.withColumn("probes", F.col("node") == F.col("leader")), node_blocks
        )
        components = self._scratch.keep(connected_components(edges, self._scratch))

        unresolved, n_unresolved = self._scratch.keep_counted(
            self._unsettled(members.drop("label"), components)
        )
        if not n_unresolved:
            return components
        node_blocks = self._in_blocks(
            self._suspects.join(unresolved.select("node", "label").distinct(), "node")
        )
        second_pass_edges = self._links(
            unresolved.drop("label").join(node_blocks, "node"), node_blocks
        )
        return connected_components(
            second_pass_edges.unionByName(components.toDF("source", "target")),
            self._scratch,
        )

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Return each `node` with its `label` and assigned `block`, co-locating each family's cluster representatives."""
        sort_keys = ["family", F.col("label") != F.col("node"), "label", "node"]
        node_sizes = nodes.select("node", "family", "label", "n_bytes")
        node_offsets = with_exclusive_prefix_sum(
            node_sizes, "offset", "n_bytes", sort_keys, self._scratch
        )
        return self._scratch.keep(
            node_offsets.select(
                "node", "label", F.expr(f"offset div {self._block_bytes} AS block")
            )
        )

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return members of buckets that span both blocks and clusters. `probes` flags those outside the largest cluster."""
        members = _with_component_label(
            members.select("bucket", "node", "block"), components
        )
        cluster_stats = members.groupBy("bucket", "label").agg(
            F.count("*").alias("n_nodes"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        bucket_stats = cluster_stats.groupBy("bucket").agg(
            F.sum("n_nodes").alias("n_nodes"),
            F.max_by("label", "n_nodes").alias("largest"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
        unresolved = skew_aware_lookup(
            members,
            self._scratch.keep(bucket_stats.filter("is_open")),
            ["bucket"],
            "n_nodes",
        ).filter("is_open")
        return unresolved.select(
            "bucket",
            "node",
            "label",
            (F.col("label") != F.col("largest")).alias("probes"),
        )

    def _links(self, members: DataFrame, node_blocks: DataFrame) -> DataFrame:
        """Find edges by comparing each probe with its whole bucket. A text is shuffled once per tile that needs it."""
        probes = members.filter("probes").select(
            "bucket", "node", F.col("block").alias("from_block")
        )
        bucket_blocks = (
            members.select("bucket", "block").distinct(),
            probes.select("bucket", "from_block").distinct(),
        )
        block_pairs = self._scratch.keep(null_safe_join(*bucket_blocks, ["bucket"]))
        pair_sides = members.join(block_pairs, ["bucket", "block"]), probes.join(
            block_pairs, ["bucket", "from_block"]
        )
        tile_key = F.least("block", "from_block").alias("low"), F.greatest(
            "block", "from_block"
        ).alias("high")
        tile_assignments = union_all(
            side.select(*tile_key, "node") for side in pair_sides
        )
        candidate_texts = self._suspects.select("node", "buckets", "text").join(
            node_blocks.drop("block"), "node"
        )
        tiles = (
            tile_assignments.distinct()
            .join(candidate_texts, "node")
            .groupBy("low", "high")
        )
        config = self._likeness
        edges = tiles.applyInArrow(
            lambda tile: _verify_tile(tile, config), "source bigint, target bigint"
        )
        return self._scratch.keep(edges)


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's verified candidate pairs, so there are fewer edges than nodes."""
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    buckets = (
        tile["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
        .T.copy()
    )
    shingles = build_weighted_shingles(
        tile["text"].combine_chunks(), config.shingle_words
    )
    weight_buffer = np.zeros(len(shingles.hashes))
    threshold = config.threshold - _FLOAT_TOLERANCE
    edges = []
    for i in range(len(tile)):
        shares_bucket = (buckets[:, i:] == buckets[:, i, None]).any(axis=0)
        candidates = i + np.flatnonzero(shares_bucket & (labels[i:] != labels[i]))
        if not len(candidates):
            continue
        for j in candidates[
            similarity_upper_bounds(shingles, i, candidates, weight_buffer) >= threshold
        ]:
            if (
                labels[j] != labels[i]
                and probability_jaccard(shingles, i, j) >= threshold
            ):
                labels[labels == labels[j]] = labels[i]
                edges.append((nodes[i], nodes[j]))
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": source, "target": target})
