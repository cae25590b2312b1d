"""Exact deduplication using skew-resistant salted aggregation and Spark built-in functions.

Duplicates are aggregated in three stages: within each task, within each salted digest group, and across salts.
Every stage groups by both the digest and the full content, so hash collisions never merge different texts.
However many duplicates a text has, each task emits one row for it and the final stage receives one row per salt.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.documents import WHITESPACE, text_or_empty, workspace
from kerbstone.llm.skew import skew_aware_lookup
from kerbstone.operators.joins import attach, matching, unmatched
from kerbstone.storage.scratch import materialise

N_SALTS = 256

TextFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as a lowercase hex string."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = without_white_space,
    digest: TextFunction = sha256,
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `digest` for each input row.

    Among rows with the same normalised text, the one with the longest original text is kept, with ties broken by
    smallest id. Null and empty texts form one group. Every row counts towards `group_size`; rows that tie on both
    length and id are indistinguishable and get the same `kept` value.
    """
    text = text_or_empty()
    rank = F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
    )
    contents_df = docs.select(rank.alias("rank"), normalise(text).alias("content"))
    contents_df = contents_df.withColumn("digest", digest(F.col("content")))
    with workspace(docs.sparkSession):
        groups_df = materialise(
            aggregate_duplicates(contents_df, n_salts).drop("content")
        )
    return _join_duplicate_groups(contents_df, groups_df, n_salts).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        "digest",
    )


def aggregate_duplicates(contents_df: DataFrame, n_salts: int) -> DataFrame:
    """Group by `digest` and `content`, returning the minimum `rank` as `winner` and the row count as `group_size`.

    All rows in a partition share a salt, so the first aggregation's map-side combine is the per-task stage.
    """
    salted_groups = contents_df.withColumn(
        "salt", F.spark_partition_id() % n_salts
    ).groupBy("digest", "salt", "content")
    partial_agg_df = salted_groups.agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )
    return partial_agg_df.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )


def _join_duplicate_groups(
    contents_df: DataFrame, groups_df: DataFrame, n_salts: int
) -> DataFrame:
    """Join each row to its duplicate group on digest, adding content to the join key where digests collide."""
    colliding_digests_df = (
        groups_df.groupBy("digest").count().filter(F.col("count") > 1)
    )
    row_digests_df = contents_df.drop("content")
    if colliding_digests_df.isEmpty():
        return skew_aware_lookup(row_digests_df, groups_df, ["digest"], "group_size")
    non_colliding_df = unmatched(row_digests_df, colliding_digests_df, ["digest"])
    colliding_df = matching(contents_df, colliding_digests_df, ["digest"])
    resolved_df = attach(
        colliding_df, aggregate_duplicates(colliding_df, n_salts), ["digest", "content"]
    ).drop("content")
    return skew_aware_lookup(
        non_colliding_df, groups_df, ["digest"], "group_size"
    ).unionByName(resolved_df)
