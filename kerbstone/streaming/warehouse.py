"""Incrementally load the star schema from the licence stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.plans.cleaning.datasets import quarantine_terraces
from kerbstone.registers import licences
from kerbstone.registers.pairs import ROW_NUMBER_COLUMNS
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace, materialise
from kerbstone.storage.target import Target
from kerbstone.streaming.backfill import backfill
from kerbstone.streaming.feeds import LICENCE_FEED
from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.licences import get_licence_quarantine
from kerbstone.warehouse.batch import TERRACE_INPUT_COLUMNS, FactBatch, clean_terraces
from kerbstone.warehouse.model import (
    FACT_COLUMNS,
    LIVE_FACT_TABLE,
    NATURAL_KEYS,
    with_attributes,
)
from kerbstone.warehouse.store import Warehouse


def stream_load_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join incoming licences to terraces, insert new dimension members, then upsert one fact per pair."""
    raw_terraces = read_table(spark, source, "terraces", TERRACE_INPUT_COLUMNS)
    output = Target(spark, target)
    quarantine_terraces(raw_terraces, output)
    return backfill(WarehouseLoadJob(output, raw_terraces), source).select(
        *ROW_NUMBER_COLUMNS,
        *NATURAL_KEYS,
        "fecha",
        "ref_licencia",
        licences.STATUS_COLUMN,
        "desc_barrio",
        "superficie_to"
    )


class WarehouseLoadJob(StreamJob):
    """Maintains the warehouse dimensions and a fact table that late-arriving rows can update.

    Facts are keyed by terrace row and licence deduplication key, keeping the lowest licence row number.
    A late row with a lower number therefore replaces its duplicate's facts in a single commit.
    Dimensions are append-only, so members from superseded duplicates remain. Terraces are prepared once.
    """

    feeds = (LICENCE_FEED,)

    def __init__(self, target: Target, raw_terraces: DataFrame):
        super().__init__(target, LIVE_FACT_TABLE)
        self.warehouse = Warehouse(target)
        self.rejected = get_licence_quarantine(target, LIVE_FACT_TABLE)
        self._facts = self.warehouse.live_facts
        self._terraces = materialise(clean_terraces(raw_terraces))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rejected_df = licences.validate_rows(batch).rejected
        run_concurrently(
            batch.sparkSession,
            lambda: self._load(batch),
            lambda: self.rejected.upsert(rejected_df),
        )

    def read(self) -> DataFrame:
        """Return the current facts joined to their dimension attributes."""
        return with_attributes(self._facts.read(), self.warehouse.members)

    def _load(self, raw_licences: DataFrame) -> None:
        keyed_licences = raw_licences.withColumn(
            "licence_key", F.struct(*licences.DEDUP_KEY)
        )
        with ScratchSpace(self.target.spark) as scratch:
            batch = FactBatch.against(
                self._terraces, keyed_licences, scratch, carry=["licence_key"]
            )
            self.warehouse.extend_dimensions(batch)
            pairs = batch.with_keys(
                lambda dim: self.warehouse.members_for(dim, batch.members(dim), scratch)
            ).pairs()
            self._facts.upsert(
                pairs.select(*ROW_NUMBER_COLUMNS, "licence_key", *FACT_COLUMNS)
            )
