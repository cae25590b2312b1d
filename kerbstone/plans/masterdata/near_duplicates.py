"""Find near-duplicates that exact deduplication misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.text import clean_or_null
from kerbstone.operators.columns import evaluate_once
from kerbstone.operators.joins import matching, null_safe_join
from kerbstone.operators.similarity import find_similar_text_pairs
from kerbstone.operators.tiling import plan_salt_grids, tiled_join
from kerbstone.registers import licences
from kerbstone.registers.licences import BUSINESS_KEY
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import materialise

MAX_EDIT_DISTANCE = 2


def find_near_duplicate_licences(
    spark: SparkSession, source: str, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Pair deduplicated rows of the same licence whose cleaned trade names are at most `max_edits` edits apart.

    Comparisons run on distinct names rather than rows, and only between names that could be within that distance.
    """
    licence_rows = materialise(
        _get_repeated_licence_rows(read_table(spark, source, "licences"))
    )
    duplicate_names = (
        licence_rows.groupBy(*BUSINESS_KEY, "rotulo").count().filter(F.col("count") > 1)
    )
    self_pair_exprs = {
        "text_a": F.col("rotulo"),
        "text_b": F.col("rotulo"),
        "n_edits": F.lit(0),
    }
    name_pairs = find_similar_text_pairs(
        licence_rows, BUSINESS_KEY, "rotulo", max_edits
    ).unionByName(duplicate_names.withColumns(self_pair_exprs).drop("rotulo", "count"))

    rows_a, rows_b = (
        licence_rows.withColumnsRenamed({"rotulo": f"text_{side}", "row_no": side})
        for side in "ab"
    )
    left_df = null_safe_join(name_pairs, rows_a, [*BUSINESS_KEY, "text_a"])
    join_keys = [*BUSINESS_KEY, "text_b"]
    row_pairs = tiled_join(
        left_df, rows_b, join_keys, plan_salt_grids(rows_b, rows_b, join_keys)
    )
    return row_pairs.filter((F.col("n_edits") > 0) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("row_no_a"),
        F.greatest("a", "b").alias("row_no_b"),
        *BUSINESS_KEY,
        "n_edits",
    )


def _get_repeated_licence_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows of the few licences that still have multiple rows after exact deduplication.

    Trade names are cleaned, and rows without one are dropped.
    """
    deduplicated_df = licences.filter_complete_keys(
        raw_df.groupBy(*licences.DEDUP_KEY).agg(F.min("row_no").alias("row_no"))
    )
    repeated_df = matching(
        deduplicated_df,
        deduplicated_df.groupBy(*BUSINESS_KEY).count().filter(F.col("count") > 1),
        BUSINESS_KEY,
    )
    return evaluate_once(repeated_df, {"rotulo": clean_or_null("rotulo")}).dropna(
        subset="rotulo"
    )
