"""Edit-distance similarity join that avoids all-pairs comparison within large groups.

Each text gets blocking signatures such that two texts within k edits always share one, and only texts that
share a signature are compared. The signature scheme depends on the text:

- short texts: every variant with up to k characters deleted (Bocek, Hunt and Stiller, "Fast
  similarity search in large dictionaries", 2007). A common prefix such as "restaurante" does not make
  two names more likely to share one;
- long texts, which would have too many variants: k + 1 segments, of which k edits leave at least one intact (Li,
  Deng, Wang and Feng, "Pass-Join", 2011). When many texts share a segment, their common parts are removed, which
  never increases the distance of a similar pair, and the remainders get new signatures as a separate group;
- texts in a small group: one shared signature, as comparing all pairs is cheaper than generating signatures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import attach, null_safe_join
from kerbstone.operators.snapshots import union_all
from kerbstone.operators.tiling import plan_salt_grids, tiled_join
from kerbstone.storage.scratch import ScratchSpace

SMALL_GROUP_SIZE = 16
SHORT_TEXT_LENGTH = 64
TEXTS_PER_TASK = 10_000


def find_similar_text_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    small_group_size: int = SMALL_GROUP_SIZE,
    short: int = SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Find all pairs of distinct texts in the same group that are at most `max_edits` apart.

    The result has the grouping `keys`, `text_a` < `text_b`, and their Levenshtein distance `n_edits`.
    `small_group_size` and `short` only tune performance and do not affect the result.
    """
    scratch = ScratchSpace(df.sparkSession)
    texts = (
        df.select(*keys, F.col(text_col).alias("_text"))
        .dropna(subset="_text")
        .distinct()
    )
    group_sizes = (
        texts.groupBy(*keys)
        .agg(F.count("*").alias("_n_texts"))
        .filter(F.col("_n_texts") > 1)
    )
    texts = scratch.keep(
        null_safe_join(texts, group_sizes, keys).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    keyed_texts = texts.select(
        F.xxhash64(*keys).alias("_group"), "_n_texts", "_id", "_text"
    )
    candidates = find_candidate_pairs(
        keyed_texts, max_edits, scratch, small_group_size, short
    )

    left, right = (
        texts.select(*keys, "_id", "_text").toDF(*keys, f"_{side}", f"text_{side}")
        for side in "ab"
    )
    pairs = attach(attach(candidates, left, ["_a"]), right, [*keys, "_b"])
    distances = pairs.select(
        *keys,
        "text_a",
        "text_b",
        F.levenshtein("text_a", "text_b", max_edits).alias("n_edits"),
    )
    ordered = distances.withColumns(
        {
            "text_a": F.least("text_a", "text_b"),
            "text_b": F.greatest("text_a", "text_b"),
        }
    )
    return ordered.filter(F.col("n_edits") >= 0)


def find_candidate_pairs(
    texts: DataFrame,
    max_edits: int,
    scratch: ScratchSpace,
    small_group_size: int = SMALL_GROUP_SIZE,
    short: int = SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Return the ID pairs `_a` < `_b` that share a signature. `texts` needs `_id`, `_text`, `_group` and `_n_texts`."""
    is_small_group = F.col("_n_texts") <= small_group_size
    length = F.length("_text")
    signature_dfs = []
    # Keep segments non-empty, so every iteration shortens the texts.
    short = max(short, 2 * max_edits)
    while True:
        n_texts, n_long = texts.agg(
            F.count("*"), F.count_if(~is_small_group & (length > short))
        ).first()
        n_partitions = max(
            n_texts // TEXTS_PER_TASK, scratch.spark.sparkContext.defaultParallelism
        )
        large_groups = texts.filter(~is_small_group).repartition(n_partitions, "_id")
        signature_dfs.append(
            texts.filter(is_small_group).select(
                F.col("_group").alias("_signature"), "_id"
            )
        )
        # The short and long length ranges overlap, so both texts of a similar pair always share a range.
        signature_dfs.append(
            _deletion_signatures(
                large_groups.filter(length <= short + max_edits), max_edits
            )
        )
        if not n_long:
            break
        members = scratch.keep(
            _group_candidate_buckets(
                _generate_segments(large_groups.filter(length > short), max_edits)
            )
        )
        signature_dfs.append(
            members.filter(is_small_group).select(
                F.col("_group").alias("_signature"), "_id"
            )
        )
        texts = members.filter(~is_small_group)

    signatures = scratch.keep(union_all(signature_dfs).distinct())
    left = signatures.toDF("_signature", "_a")
    right = signatures.toDF("_signature", "_b").hint("merge")
    pairs = tiled_join(
        left,
        right,
        ["_signature"],
        plan_salt_grids(signatures, signatures, ["_signature"], scratch),
    )
    return pairs.filter(F.col("_a") < F.col("_b")).select("_a", "_b").distinct()


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each variant of a text with up to `max_edits` characters deleted.

    Deletions run left to right, so no set of positions is repeated. A position past the end deletes nothing.
    """
    variants = texts.withColumns({"_rest": F.col("_text"), "_position": F.lit(1)})
    for _ in range(max_edits):
        variants = variants.withColumn(
            "_position", _explode_range(F.col("_position"), F.length("_rest") + 1)
        )
        variants = variants.withColumn(
            "_rest", F.overlay("_rest", F.lit(""), "_position", 1)
        )
    return variants.select(F.xxhash64("_group", "_rest").alias("_signature"), "_id")


def _generate_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate segments for each possible length of a match no longer than the text, at every shift edits allow.

    Each row has a `_bucket` hash, the text without the segment (`_rest`), and `_is_own`, which is true if the
    segment comes from the text's own unshifted segmentation.
    """
    segments = (
        texts.withColumn(
            "_length", _explode_range(F.length("_text") - max_edits, F.length("_text"))
        )
        .withColumn("_segment", _explode_range(0, max_edits))
        .withColumn("_shift", _explode_range(-max_edits, max_edits))
    )
    width = (F.col("_length") / (max_edits + 1)).cast("int")
    start = F.col("_segment") * width + F.col("_shift") + 1
    return segments.filter(start >= 1).select(
        F.xxhash64(
            "_group", "_length", "_segment", F.substring("_text", start, width)
        ).alias("_bucket"),
        "_id",
        F.overlay("_text", F.lit(""), start, width).alias("_rest"),
        ((F.col("_length") == F.length("_text")) & (F.col("_shift") == 0)).alias(
            "_is_own"
        ),
    )


def _group_candidate_buckets(segments: DataFrame) -> DataFrame:
    """Convert buckets that may contain a similar pair into groups, stripping their common prefix and suffix.

    Buckets with the same members are merged into one group, so rows do not multiply with every iteration.
    """
    remainder = F.col("_rest")
    length = F.length("_rest")
    buckets = segments.groupBy("_bucket").agg(
        F.count_distinct("_id").alias("_n_texts"),
        F.xxhash64(F.sum_distinct(F.xxhash64("_id").cast("decimal(20, 0)"))).alias(
            "_group"
        ),
        F.bool_or("_is_own").alias("_has_owner"),
        F.min(length).alias("_shortest"),
        _common_prefix_length(F.min(remainder), F.max(remainder)).alias("_opening"),
        _common_prefix_length(
            F.min(F.reverse(remainder)), F.max(F.reverse(remainder))
        ).alias("_ending"),
    )
    members = null_safe_join(
        segments,
        buckets.filter(F.col("_has_owner") & (F.col("_n_texts") > 1)),
        ["_bucket"],
    )
    n_common = F.least(F.col("_opening") + F.col("_ending"), "_shortest")
    stripped = F.substring(remainder, F.col("_opening") + 1, length - n_common)
    return members.select(
        "_group", "_n_texts", "_id", stripped.alias("_text")
    ).distinct()


def _common_prefix_length(first: Column, last: Column) -> Column:
    """Return the length of the prefix shared by two strings, and hence by all strings that sort between them."""
    characters = (
        F.regexp_extract_all(text, F.lit("(?s)."), 0) for text in (first, last)
    )
    mismatches = F.zip_with(*characters, lambda a, b: ~a.eqNullSafe(b))
    return (F.array_position(F.array_append(mismatches, True), True) - 1).cast("int")
