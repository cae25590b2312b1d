"""Reconcile the registers. Joined pairs are counted by multiplying per-key counts, without materialising the join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import total
from kerbstone.functions.text import clean
from kerbstone.operators.aggregates import count_per_table
from kerbstone.operators.columns import melt
from kerbstone.operators.joins import matching
from kerbstone.registers import licences, pairs, sites, terraces
from kerbstone.session import create_small_dataframe
from kerbstone.sources.tables import read_tables


def join_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Group premises by join cardinality to show where the integration drops rows or fans out.

    `shape` is 'terrace_only', 'licence_only', or a terrace-to-licence cardinality such as 'one_to_many'. `n_pairs`
    sums to the row count of the integrated table, and `max_pairs` is the largest pair count for a single premises.
    """
    raw_terraces_df, raw_licences_df = read_tables(
        spark, source, "terraces", "licences"
    ).values()
    join_inputs = {
        "n_terraces": terraces.prepare(raw_terraces_df),
        "n_licences": licences.prepare(raw_licences_df),
    }
    n_terraces, n_licences = map(F.col, join_inputs)

    def label_cardinality(n_rows: Column) -> Column:
        return F.when(n_rows == 1, "one").otherwise("many")

    cardinality = (
        F.when(n_licences == 0, "terrace_only")
        .when(n_terraces == 0, "licence_only")
        .otherwise(
            F.concat_ws(
                "_to_", label_cardinality(n_terraces), label_cardinality(n_licences)
            )
        )
    )
    key_counts_df = count_per_table(join_inputs, pairs.JOIN_KEY)
    return key_counts_df.groupBy(cardinality.alias("shape")).agg(
        F.count("*").alias("n_keys"),
        F.sum(n_terraces).alias("n_terraces"),
        F.sum(n_licences).alias("n_licences"),
        F.sum(n_terraces * n_licences).alias("n_pairs"),
        F.max(n_terraces * n_licences).alias("max_pairs"),
    )


def find_orphan_premises_references(spark: SparkSession, source: str) -> DataFrame:
    """Find premises referenced by terraces or licences but missing from the register, and flag late arrivals."""
    tables = read_tables(
        spark, source, "terraces", "licences", "premises", "premises_next"
    )
    key_counts_df = count_per_table(tables, ["id_local"]).dropna(subset="id_local")
    return key_counts_df.filter(
        (F.col("terraces") + F.col("licences") > 0) & (F.col("premises") == 0)
    ).select(
        "id_local",
        F.col("terraces").alias("n_terrace_rows"),
        F.col("licences").alias("n_licence_rows"),
        (F.col("premises_next") > 0).alias("arrived_later"),
    )


def shared_column_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Count the terrace-licence pairs with equal, different or missing values for each site column."""
    raw_terraces_df, raw_licences_df = read_tables(
        spark, source, "terraces", "licences"
    ).values()
    values = {name: _to_comparable_string(name) for name in sites.COLUMNS}
    melted_tables = {
        "terraces": melt(terraces.prepare(raw_terraces_df), pairs.JOIN_KEY, values),
        "licences": melt(
            licences.prepare(
                matching(raw_licences_df, raw_terraces_df, pairs.JOIN_KEY)
            ),
            pairs.JOIN_KEY,
            values,
        ),
    }

    def count_non_null(n_rows: Column) -> Column:
        return total(F.when(F.isnotnull("value"), n_rows))

    n_terraces, n_licences = map(F.col, melted_tables)
    n_equal = count_non_null(n_terraces * n_licences)
    n_comparable = count_non_null(n_terraces) * count_non_null(n_licences)
    value_counts_df = count_per_table(
        melted_tables, [*pairs.JOIN_KEY, "column_name", "value"]
    )
    pair_counts_df = value_counts_df.groupBy(*pairs.JOIN_KEY, "column_name").agg(
        n_equal.alias("n_equal"),
        (n_comparable - n_equal).alias("n_different"),
        (F.sum(n_terraces) * F.sum(n_licences) - n_comparable).alias("n_missing"),
    )
    column_names_df = create_small_dataframe(
        spark, [(name,) for name in sites.COLUMNS], "column_name string"
    )
    return (
        pair_counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_equal", "n_different", "n_missing")
            )
        )
    )


def _to_comparable_string(name: str) -> Column:
    """Convert a prepared site column to a canonical string for comparison. Adding zero normalises -0.0 to 0.0."""
    if name in sites.COORDINATE_COLUMNS or sites.COLUMNS[name] != "string":
        return (F.col(name) + 0).cast("string")
    return clean(name)
