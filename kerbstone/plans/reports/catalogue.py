"""Reports on the book catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import positive_or_null, total
from kerbstone.functions.text import clean_elements
from kerbstone.operators.aggregates import mode_from_counts
from kerbstone.operators.duplicates import keep_first
from kerbstone.registers import books
from kerbstone.sources.tables import read_table


def books_by_author(spark: SparkSession, source: str) -> DataFrame:
    """Return each author's book count, total pages and most frequent category.

    Books with the same non-null source id are deduplicated, and unknown page counts are imputed with the mean.
    """
    raw_df = read_table(spark, source, "books").select(
        "row_no", "source_id", "page_count", "authors", "categories"
    )
    keyed_df = raw_df.withColumn(
        "unidentified_row", F.when(F.col("source_id").isNull(), F.col("row_no"))
    )
    deduped_df = books.fill_page_counts(
        keep_first(keyed_df, ["source_id", "unidentified_row"], ["row_no"])
    )

    # Prepend a null category to each book so that one aggregation yields both per-category and per-author totals.
    exploded_df = deduped_df.select(
        F.explode(clean_elements("authors")).alias("author"),
        F.array_prepend(clean_elements("categories"), F.lit(None).cast("string")).alias(
            "categories"
        ),
        positive_or_null("page_count").alias("pages"),
    ).withColumn("category", F.explode("categories"))
    category_totals_df = exploded_df.groupBy("author", "category").agg(
        F.count("*").alias("n_books"), F.sum("pages").alias("pages")
    )
    is_author_total = F.col("category").isNull()
    return category_totals_df.groupBy("author").agg(
        total(F.when(is_author_total, F.col("n_books"))).alias("n_books"),
        total(F.when(is_author_total, F.col("pages"))).alias("total_pages"),
        mode_from_counts("category", "n_books").alias("top_category"),
    )
