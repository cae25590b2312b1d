"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its own edges, every node is assigned the lowest-ranked
representative found by any task, and the edges are relabelled to connect representatives. Ranks are hashes that
change each iteration, so even a long path shrinks by a constant factor and the number of iterations is logarithmic
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The edges of a high-degree node or
a giant component never have to be collected in one task.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import attach
from kerbstone.session import create_small_dataframe
from kerbstone.storage.scratch import ScratchSpace

# Maximum number of Arrow batches of edges a task holds in memory, regardless of partition size.
BATCHES_PER_CHUNK = 100
# Smaller partitions are coalesced, because more edges per task means more contraction per iteration.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchSpace | None = None,
    batches_per_chunk: int = BATCHES_PER_CHUNK,
) -> DataFrame:
    """Map each `node` that has an edge to another node to its `component`, identified by a representative node.

    `edges` is undirected and has the columns `source` and `target`, both integers or both strings. The result is
    valid for the lifetime of `scratch`; each iteration's edges are freed once the next iteration's are written.
    """
    spark, mappings = edges.sparkSession, []
    scratch = scratch or ScratchSpace(spark)
    previous_scratch = ScratchSpace(spark)
    for iteration in count():
        current_scratch = ScratchSpace(spark)
        with previous_scratch:
            edges, n_edges = current_scratch.keep_counted(_deduplicate_edges(edges))
        if not n_edges:
            current_scratch.free()
            break
        mappings.append(
            scratch.keep(
                _find_representatives(
                    edges.coalesce(n_edges // EDGES_PER_TASK + 1),
                    iteration,
                    batches_per_chunk,
                )
            )
        )
        edges = _relabel(
            _relabel(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        previous_scratch = current_scratch

    # Compose the mappings in reverse, smallest first, so each iteration's nodes are processed only once.
    representatives = (
        mappings.pop()
        if mappings
        else create_small_dataframe(spark, [], edges.schema).toDF("node", "leader")
    )
    for mapping in reversed(mappings):
        representatives = _relabel(mapping, "leader", representatives)
    return representatives.select("node", F.col("leader").alias("component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _relabel(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its representative, leaving unmapped nodes unchanged."""
    joined = attach(
        df,
        mapping.select(F.col("node").alias(node_col), F.col("leader").alias("_leader")),
        [node_col],
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _find_representatives(
    edges: DataFrame, iteration: int, batches_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-ranked node in any of its local components."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                chunk["source"].chunks + chunk["target"].chunks
            ).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            ranks = np.empty(len(nodes), np.int64)
            ranks[codes] = np.concatenate(
                [chunk["source_rank"].to_numpy(), chunk["target_rank"].to_numpy()]
            )
            # Nodes are indexed by rank, so the root of each component is its lowest-ranked node.
            by_rank = np.argsort(ranks)
            parent = np.arange(len(nodes))
            local_edges = np.argsort(by_rank)[codes].reshape(2, -1)
            while local_edges.size:
                # Union-find: link each root to its lowest neighbour, compress paths, and drop intra-component edges.
                np.minimum.at(parent, local_edges.max(axis=0), local_edges.min(axis=0))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                local_edges = parent[local_edges]
                local_edges = local_edges[:, local_edges[0] != local_edges[1]]
            roots = by_rank[parent]
            yield pa.record_batch(
                {
                    "node": nodes.take(by_rank),
                    "leader": nodes.take(roots),
                    "rank": ranks[roots],
                }
            )

    node_type = edges.schema["source"].dataType.simpleString()
    ranked = edges.withColumns(
        {
            f"{side}_rank": F.xxhash64(side, F.lit(iteration))
            for side in ("source", "target")
        }
    )
    candidates = ranked.mapInArrow(
        find_local_representatives, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
