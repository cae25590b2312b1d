"""Streaming jobs that update terrace state and area totals as snapshot files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import descending_sort_key, total
from kerbstone.operators.duplicates import deduplicate_stream
from kerbstone.registers import terraces
from kerbstone.storage.keyed_table import KeyedTable
from kerbstone.storage.target import Target
from kerbstone.streaming.backfill import backfill
from kerbstone.streaming.feeds import TERRACE_FEED
from kerbstone.streaming.job import RunningTotalsJob, StreamJob

_REPORT_KEY = ("snapshot_month", "desc_barrio_local")


def stream_current_terraces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest state of each terrace. Late-arriving snapshots never overwrite newer records."""
    return backfill(CurrentTerracesJob(Target(spark, target)), source)


def stream_area_by_neighbourhood(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each snapshot's area report, deduplicating redelivered rows."""
    return backfill(AreaReportJob(Target(spark, target)), source)


class CurrentTerracesJob(StreamJob):
    """Upserts one record per terrace, keeping the lowest row number from its latest snapshot."""

    feeds = (
        TERRACE_FEED.only("id_terraza", "snapshot_month", *terraces.STATE_COLUMNS),
    )

    def __init__(self, target: Target):
        super().__init__(target, "current_terraces")
        self._current = KeyedTable(
            self.table,
            ["id_terraza"],
            [descending_sort_key("snapshot_month"), "row_no"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.dropna(subset="id_terraza")
        return terraces.normalise_state(
            valid_df.select(
                "id_terraza", "snapshot_month", "row_no", *terraces.STATE_COLUMNS
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._current.upsert(batch)

    def read(self) -> DataFrame:
        return self._current.read()


class AreaReportJob(RunningTotalsJob):
    """Maintains totals per snapshot and raw neighbourhood name, with stateful deduplication by row number."""

    feeds = (TERRACE_FEED.only(*_REPORT_KEY, "superficie_es"),)

    def __init__(self, target: Target):
        super().__init__(target, "area_by_snapshot", _REPORT_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = terraces.screen(stream).accepted.dropna(subset="desc_barrio_local")
        return (
            deduplicate_stream(
                valid_df.select("row_no", *_REPORT_KEY, "superficie_es"), "row_no"
            )
            .groupBy(*_REPORT_KEY)
            .agg(
                F.count("*").alias("n_rows"),
                total(terraces.total_area()).alias("superficie_to"),
            )
        )
