"""Join streaming licences to premises records that may arrive later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import seconds_between
from kerbstone.functions.text import clean
from kerbstone.operators.joins import attach
from kerbstone.storage.keyed_table import KeyedTable
from kerbstone.storage.target import Target
from kerbstone.streaming.backfill import backfill
from kerbstone.streaming.feeds import LICENCE_FEED, PREMISES_FEED
from kerbstone.streaming.job import StreamJob

_LICENCE_COLUMNS = ("row_no", "id_local", "landed_at")


def stream_licences_await_premises(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join each incoming licence to its earliest premises record and report the wait time.

    The last three columns are null for licences that are still unmatched.
    """
    return backfill(LicencePremisesJoinJob(Target(spark, target)), source)


class LicencePremisesJoinJob(StreamJob):
    """Joins the licence and premises feeds using two persisted state tables.

    A stream-stream join cannot emit unmatched licences without a watermark, and would put all licences for
    a hot premises key in one state partition. Here licences are keyed by row number instead. Both
    tables are clustered by premises, so each micro-batch reads only the files containing its premises.
    """

    feeds = (
        LICENCE_FEED.only("id_local"),
        PREMISES_FEED.only("id_local", "desc_barrio_local"),
    )

    def __init__(self, target: Target):
        super().__init__(target, "awaiting_licences")
        # `match` is a struct that sorts by arrival time and then by row number.
        self._premises = KeyedTable(
            target.table("earliest_premises"),
            ["id_local"],
            ["match"],
            cluster_by="id_local",
        )
        self._licences = KeyedTable(
            self.table, ["row_no"], [F.isnull("match"), "match"], cluster_by="id_local"
        )

    def transform(
        self, licence_stream: DataFrame, premises_stream: DataFrame
    ) -> DataFrame:
        match = F.struct(
            "landed_at", "row_no", clean("desc_barrio_local").alias("desc_barrio")
        ).alias("match")
        premises = premises_stream.dropna(subset="id_local").select("id_local", match)
        return licence_stream.select(*_LICENCE_COLUMNS).unionByName(
            premises, allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's premises, then match new licences and rematch stored licences for those premises."""
        new_premises = batch.filter(F.isnotnull("match")).select("id_local", "match")
        self._premises.upsert(new_premises)

        licences = batch.filter(F.isnull("match")).withColumn("is_new", F.lit(True))
        if self.table.exists():
            affected_licences = self._licences.read_matching(new_premises)
            licences = licences.unionByName(
                affected_licences.withColumn("is_new", F.lit(False))
            )
        earliest_premises = self._premises.read_matching(batch)
        joined_df = attach(
            licences.withColumnRenamed("match", "before"),
            earliest_premises,
            ["id_local"],
        )
        needs_upsert = F.col("is_new") | ~F.col("match").eqNullSafe(F.col("before"))
        self._licences.upsert(
            joined_df.filter(needs_upsert).select(*_LICENCE_COLUMNS, "match")
        )

    def read(self) -> DataFrame:
        """Return all ingested licences with their premises record and wait time in whole seconds."""
        match = F.col("match")
        wait_seconds = seconds_between("landed_at", match["landed_at"])
        return self._licences.read().select(
            "row_no",
            "id_local",
            match["row_no"].alias("premises_row_no"),
            match["desc_barrio"].alias("desc_barrio"),
            F.when(wait_seconds < 0, 0).otherwise(wait_seconds).alias("wait_seconds"),
        )
