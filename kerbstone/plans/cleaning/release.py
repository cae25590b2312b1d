"""Publish the five output datasets as a single release for CSV consumers."""

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.names import column
from kerbstone.operators.cleaning import empty_as_null
from kerbstone.operators.snapshots import union_all
from kerbstone.plans.cleaning.datasets import quarantine_licences, quarantine_terraces
from kerbstone.plans.cleaning.integration import CORE_COLUMNS
from kerbstone.plans.reports.areas import area_totals
from kerbstone.registers import books, licences, pairs, terraces
from kerbstone.session import session_settings, create_small_dataframe
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

RELEASE = "release"
# Directory names expected by downstream consumers.
DATASETS = (
    "Terrazas_Normalizadas",
    "Licencias_SinDuplicados",
    "Books_Limpio",
    "Licencias_Terrazas_Integradas",
    "Superficies_Agregadas",
)
# Counting parses every field, which is expensive per byte, so use smaller input splits than usual.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}
# Cached data is read only a few times, so compressing it would cost more than it saves.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def publish_release(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot: str = "licences",
) -> DataFrame:
    """Atomically publish terraces, licences, books, terrace-licence pairs and the area report to `exports/release`.

    `snapshot` is the name of the licence table. A successful run replaces the previous release; a failed run leaves
    it unchanged. Returns the row and empty-field counts of the published files.
    """
    output = Target(spark, target)
    with (
        ScratchSpace(spark) as scratch,
        closing(build_release_datasets(source, snapshot, output, scratch)) as datasets,
    ):
        publish(datasets, output)
    return read_published_counts(output)


def build_release_datasets(
    source: str, snapshot: str, target: Target, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Quarantine each unparseable row once, then yield the datasets in `DATASETS` order.

    Terraces and licences are prepared once and cached for reuse until the iterator is exhausted or closed.
    """
    spark = target.spark
    raw_terraces = read_table(spark, source, "terraces", terraces.REQUIRED)
    raw_licences = read_table(spark, source, snapshot, licences.REQUIRED_COLUMNS)
    raw_books = read_table(spark, source, "books", books.COLUMNS)
    quarantine_terraces(raw_terraces, target)
    quarantine_licences(raw_licences.distinct(), target, snapshot)
    with (
        _persist_on_disk(
            terraces.prepare(raw_terraces.select(*terraces.REQUIRED))
        ) as prepared_terraces,
        _persist_on_disk(
            licences.prepare(raw_licences.select(*licences.REQUIRED_COLUMNS))
        ) as prepared_licences,
    ):
        yield prepared_terraces
        yield prepared_licences
        yield books.prepare(raw_books.select("row_no", *books.COLUMNS), scratch)
        prepared = prepared_terraces, prepared_licences
        yield pairs.build_pairs(raw_terraces, raw_licences, scratch, prepared).select(
            *CORE_COLUMNS
        )
        yield area_totals(prepared_terraces).orderBy("desc_barrio_local")


def publish(datasets: Iterable[DataFrame], target: Target) -> None:
    """Write the datasets and commit them together. Empty strings and nulls are both written as empty fields."""
    target.export(RELEASE).replace_all(
        zip(DATASETS, map(empty_as_null, datasets), strict=True)
    )


def read_published_counts(target: Target) -> DataFrame:
    """Count the rows (`n_rows`) and empty fields (`n_empty`) in each currently published `dataset`."""

    def compute_counts(dataset: str) -> DataFrame:
        df = target.export(RELEASE).read(dataset)
        n_empty = sum(F.count_if(column(name).isNull()) for name in df.columns)
        return df.agg(
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("n_rows"),
            n_empty.alias("n_empty"),
        )

    with session_settings(target.spark, _SMALL_SPLITS_CONF):
        counts = union_all(map(compute_counts, DATASETS))
        return create_small_dataframe(target.spark, counts.collect(), counts.schema)


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `rows` to executor disk and unpersist on exit. Lost partitions are recomputed."""
    with session_settings(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF):
        try:
            yield rows.persist(StorageLevel.DISK_ONLY)
        finally:
            rows.unpersist()
