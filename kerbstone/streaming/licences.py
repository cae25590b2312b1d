"""Merge, deduplicate and monitor incoming licence records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import parse_date
from kerbstone.functions.numbers import parse_number
from kerbstone.functions.validity import unreadable
from kerbstone.operators.snapshots import consolidate
from kerbstone.registers import licences, sites
from kerbstone.session import create_small_dataframe, run_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.storage.keyed_table import DistinctTable, KeyedTable
from kerbstone.storage.target import Target
from kerbstone.streaming.backfill import backfill
from kerbstone.streaming.feeds import LICENCE_FEED
from kerbstone.streaming.job import RunningTotalsJob, StreamJob

INTAKE_WINDOW = "15 minutes"


def stream_consolidate_licences(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Seed the merged table from the first licence snapshot, then append incoming rows that it does not contain yet.

    The result matches `consolidate_licences` regardless of batch boundaries, batch order or restarts.
    """
    job = LicenceConsolidationJob(Target(spark, target))
    job.seed(read_table(spark, source, "licences"))
    return backfill(job, source)


def stream_first_licences(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming licences, keeping the first row in file order even if its file arrives last."""
    return backfill(LicenceDeduplicationJob(Target(spark, target)), source)


def stream_intake_quality(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count incoming licence rows, missing keys and unparseable values per 15-minute window."""
    return backfill(IntakeQualityJob(Target(spark, target)), source)


def get_licence_quarantine(target: Target, name: str) -> KeyedTable:
    """Return a stream's quarantine table, keyed by `row_no` so that redelivered rows are deduplicated."""
    return KeyedTable(target.quarantine(name), ["row_no"], ["row_no"])


class LicenceConsolidationJob(StreamJob):
    """Maintains the distinct licence rows across all snapshots. The table itself is the only state."""

    feeds = (LICENCE_FEED,)

    def __init__(self, target: Target):
        super().__init__(target, "licences_merged")
        self._merged = DistinctTable(self.table)

    def seed(self, snapshot_df: DataFrame) -> None:
        """Initialise the table from a snapshot, adding the feed's columns to its schema. No-op if the table exists."""
        if not self.table.exists():
            empty_feed_df = create_small_dataframe(
                self.target.spark, [], LICENCE_FEED.schema
            )
            self._merged.replace(
                consolidate([snapshot_df, empty_feed_df], ignore=sites.LINEAGE_COLUMNS)
            )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._merged.add(batch_df.drop(*sites.LINEAGE_COLUMNS))

    def read(self) -> DataFrame:
        return self._merged.read()


class LicenceDeduplicationJob(StreamJob):
    """Deduplicates by premises, licence reference and trade name, keeping the row with the lowest `row_no`."""

    feeds = (LICENCE_FEED,)

    def __init__(self, target: Target):
        super().__init__(target, "first_licences")
        self.rejected = get_licence_quarantine(target, "first_licences")
        self._winners = KeyedTable(self.table, licences.DEDUP_KEY, ["row_no"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = licences.validate_rows(batch_df)
        updates_df = valid_df.select(
            "row_no",
            "id_local",
            "rotulo",
            *licences.DIMENSION_ATTRIBUTES,
            "fecha_dec_lic"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._winners.upsert(updates_df),
            lambda: self.rejected.upsert(rejected_df),
        )

    def read(self) -> DataFrame:
        return self._winners.read()


class IntakeQualityJob(RunningTotalsJob):
    """Maintains data quality counts per arrival time window. Duplicate deliveries are included in the counts."""

    feeds = (
        LICENCE_FEED.only(
            *licences.BUSINESS_KEY, "fecha_dec_lic", *sites.COORDINATE_COLUMNS
        ),
    )

    def __init__(self, target: Target):
        super().__init__(target, "intake_quality", ["window_start"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        invalid_x, invalid_y = (
            unreadable(name, parse_number) for name in sites.COORDINATE_COLUMNS
        )
        return stream_df.groupBy(
            F.window("landed_at", INTAKE_WINDOW)["start"].alias("window_start")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("id_local") | F.isnull("ref_licencia")).alias(
                "n_missing_key"
            ),
            F.count_if(unreadable("fecha_dec_lic", parse_date)).alias("n_bad_date"),
            F.count_if(invalid_x | invalid_y).alias("n_bad_coordinates"),
        )
