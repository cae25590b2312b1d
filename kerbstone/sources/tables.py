"""Read Parquet tables from a source folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.columns import require_columns
from kerbstone.session import map_concurrently
from kerbstone.storage.target import Target


def read_table(
    spark: SparkSession, source: str, name: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read a table, raising an error that lists any missing required columns.

    If `source` is the target of an earlier run that stored this table, read that; otherwise `<source>/<name>.parquet`.
    """
    table = Target(spark, source).table(name)
    df = (
        table.read()
        if table.exists()
        else spark.read.parquet(f"{source}/{name}.parquet")
    )
    return require_columns(df, required_cols, name)


def read_tables(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name, in the given order."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, source, name), names
            ),
            strict=True,
        )
    )
