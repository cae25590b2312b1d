"""Profile raw columns to help choose cleaning rules and preview which values they would merge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.functions.numbers import SENTINEL_VALUES, nan_as_null, total
from kerbstone.functions.text import clean, is_blank
from kerbstone.operators.aggregates import mode_from_counts, tally
from kerbstone.operators.columns import (
    FLOAT_TYPES,
    STRING,
    columns_of_type,
    transform_columns,
)
from kerbstone.operators.snapshots import union_all
from kerbstone.session import create_small_dataframe
from kerbstone.sources.tables import read_table, read_tables


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute missing, distinct and placeholder counts and the maximum string length for every register column.

    Values are profiled before cleaning. A placeholder is 0 or -1 in a numeric column, or a blank in a string column.
    """
    registers = read_tables(spark, source, "terraces", "premises", "licences")
    return union_all(
        profile_columns(raw_df.drop("row_no")).select(
            F.lit(dataset).alias("dataset"), "*"
        )
        for dataset, raw_df in registers.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns in one pass, using value counts to check each distinct value only once."""
    string_columns = columns_of_type(df, STRING)
    float_columns = columns_of_type(df, FLOAT_TYPES)

    def cast_to_string(name: str) -> Column:
        # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
        return (
            nan_as_null(name) + 0.0 if name in float_columns else column(name)
        ).cast("string")

    counts_df = tally(transform_columns(df, df.columns, cast_to_string), [], df.columns)
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts_df = create_small_dataframe(
        df.sparkSession, [(name, None, 0) for name in df.columns], counts_df.schema
    )

    value = F.col("value")
    is_text = F.col("column_name").isin(string_columns)
    is_placeholder = F.when(is_text, is_blank(value)).otherwise(
        value.try_cast("double").isin(*SENTINEL_VALUES)
    )
    kind = F.when(is_text, "text").otherwise("numeric").alias("kind")
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("column_name", kind)
        .agg(
            total(F.when(value.isNull(), F.col("votes"))).alias("n_missing"),
            F.count(value).alias("n_distinct"),
            total(F.when(is_placeholder, F.col("votes"))).alias("n_placeholder"),
            F.max(F.when(is_text, F.length(value))).alias("max_length"),
        )
    )


def find_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """List the values with multiple spellings in each licence string column, along with the most common spelling."""
    raw_df = read_table(spark, source, "licences")
    spelling_counts_df = tally(raw_df, [], columns_of_type(raw_df, STRING)).dropna(
        subset="value"
    )
    variants_df = spelling_counts_df.groupBy(
        "column_name", clean("value").alias("cleaned_value")
    ).agg(
        F.count("*").alias("n_spellings"),
        F.sum("votes").alias("n_rows"),
        mode_from_counts("value", "votes").alias("top_spelling"),
    )
    return variants_df.filter(F.col("n_spellings") > 1)
