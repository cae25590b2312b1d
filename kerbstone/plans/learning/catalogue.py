"""Impute missing values in the book catalogue from each book's other fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import positive_or_null
from kerbstone.functions.text import clean_or_null, words
from kerbstone.operators.aggregates import mode_from_counts, top_per_group
from kerbstone.operators.joins import attach, null_safe_join
from kerbstone.plans.learning.training import (
    fit_predict_log_ridge,
    split,
    store_class_predictions,
    with_split,
)
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

# Keep a (word, category) pair only if its count is more than MIN_EXCESS standard deviations above the expected count,
# and keep at most CATEGORIES_PER_WORD categories per word.
MIN_EXCESS = 4
CATEGORIES_PER_WORD = 5
# Additive smoothing for the observed and expected counts, to down-weight rare words.
SMOOTHING = 3


def learn_page_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict every book's page count from its kind (the first word of the title), category, status and edition."""
    df = read_table(spark, source, "books").select(
        "row_no",
        "page_count",
        positive_or_null("page_count").alias("known_pages"),
        F.get(words("title"), 0).alias("kind"),
        clean_or_null(F.get("categories", 0)).alias("category"),
        clean_or_null("pub_status").alias("status"),
        F.log(positive_or_null(F.col("pub_info.edition"))).alias("log_edition"),
    )
    features = ("kind", "category", "status", "log_edition")
    output = Target(spark, target)
    df = with_split(df, "known_pages")
    return fit_predict_log_ridge(
        df, features, "page_count", "predicted_pages", output, "page_counts"
    )


def learn_book_category(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict every book's first category with a bag-of-words model of its title and descriptions.

    The model is a table of word-category weights, so the vocabulary size and number of categories are unbounded.
    Each book gets its highest-scoring category, falling back to the majority class if none of its words match.
    """
    text = F.concat_ws(" ", "title", "short_description", "long_description")
    output = Target(spark, target)
    df = read_table(spark, source, "books").select(
        "row_no",
        clean_or_null(F.get("categories", 0)).alias("known_category"),
        words(text).alias("words"),
    )
    df = with_split(df, "known_category")
    train_df = split(df, "train").withColumnRenamed("known_category", "category")
    with ScratchSpace(spark) as scratch:
        model = output.table("book_category_model").store(
            fit_word_weights(train_df, scratch)
        )

    word_counts = (
        df.select("row_no", F.explode("words").alias("word"))
        .groupBy("row_no", "word")
        .count()
    )
    grouped = null_safe_join(word_counts, model, ["word"]).groupBy("row_no", "category")
    category_scores = grouped.agg(
        F.sum(F.col("count") * F.col("weight")).alias("evidence")
    )
    best = category_scores.groupBy("row_no").agg(
        mode_from_counts("category", "evidence").alias("best")
    )
    majority_class = (
        train_df.groupBy("category")
        .count()
        .agg(mode_from_counts("category", "count"))
        .scalar()
    )
    scored = df.join(best, "row_no", "left").withColumn(
        "predicted_category", F.coalesce("best", majority_class)
    )
    return store_class_predictions(
        scored, "known_category", "predicted_category", output, "book_category"
    )


def fit_word_weights(train_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute a `weight` per `word` and `category`: the smoothed log ratio of observed to expected count.

    Weights are decimals rather than floats, so summation order cannot change a prediction.
    """
    tokens = train_df.select("category", F.explode("words").alias("word"))
    counts = scratch.keep(tokens.groupBy("word", "category").count())
    n_tokens = counts.agg(F.sum("count")).scalar()
    stats = counts
    for key in ("word", "category"):
        stats = attach(
            stats, counts.groupBy(key).agg(F.sum("count").alias(f"n_{key}")), [key]
        )
    observed = F.col("count")
    expected = F.col("n_word") / n_tokens * F.col("n_category")
    weight = (
        F.log((observed + SMOOTHING) / (expected + SMOOTHING))
        .cast("decimal(9, 6)")
        .alias("weight")
    )
    significant = stats.filter(
        observed - expected > MIN_EXCESS * F.sqrt(expected)
    ).select("word", "category", weight)
    order_by = [F.desc("weight"), F.col("category")]
    return top_per_group(
        significant, ["word"], order_by, CATEGORIES_PER_WORD, "place"
    ).drop("place")
