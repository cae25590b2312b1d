"""Read source files with schema inference, for data exploration.

A scan writes its rows to the `<dataset>_scanned` table and its rejected lines to the quarantine of the same name.
With `strict`, it fails before any write if there are no files or any line would be rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.snapshots import union_all
from kerbstone.session import session_settings
from kerbstone.sources.families import BOOKS, FAMILIES, LICENCES, TERRACES, FileFamily
from kerbstone.sources.landing import open_landing
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target


def scan_latin1_files(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Read every column of the Latin-1 terrace files, with inferred types."""
    return _scan(source, TERRACES, Target(spark, target), strict)


def scan_utf8_files(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Read every column of the UTF-8 licence files, with inferred types."""
    return _scan(source, LICENCES, Target(spark, target), strict)


def scan_json_files(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Read every top-level field of the catalogue files, with inferred types."""
    return _scan(source, BOOKS, Target(spark, target), strict)


def select_files_by_prefix(spark: SparkSession, source: str) -> DataFrame:
    """List the files that match each family's prefix, without reading them."""
    landing = open_landing(spark, source)
    return union_all(
        landing.file_names(family.prefix).withColumn("dataset", F.lit(family.dataset))
        for family in FAMILIES
    )


def _scan(source: str, family: FileFamily, target: Target, strict: bool) -> DataFrame:
    spark = target.spark
    name = f"{family.dataset}_scanned"
    table = target.table(name)
    quarantine = target.quarantine(name)
    with session_settings(spark, family.settings), ScratchSpace(spark) as scratch:
        landing = open_landing(spark, source, scratch)
        parsed = family.infer(family.lines(landing, scratch), scratch)
        if strict:
            landing.require_files(family.prefix)
            parsed.require_sound()
        accepted, rejected = parsed.stage(table, quarantine)
    n_rejected = quarantine.commit(rejected, replace=True)
    n_rows = table.commit(accepted, replace=True)
    target.log("scan", dataset=family.dataset, n_rows=n_rows, n_rejected=n_rejected)
    return table.read()
