"""Base classes for streaming jobs, handling checkpoints in the target folder and the query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbstone.functions.numbers import descending_sort_key
from kerbstone.session import is_single_process, session_settings
from kerbstone.storage.keyed_table import KeyedTable
from kerbstone.storage.target import Target
from kerbstone.streaming.feeds import Feed

# State is never evicted and would outgrow the heap, so store it on disk with RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings. Each shuffle partition has its own store, so local mode uses one per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_SETTINGS | (local_settings if is_single_process(spark) else {})


class StreamJob(ABC):
    """A job that reads one stream per entry in `feeds` and incrementally updates the target's `name` table."""

    feeds: Sequence[Feed] = ()

    def __init__(self, target: Target, name: str, checkpoint_name: str | None = None):
        self.target = target
        self.table = target.table(name)
        self._checkpoint = target.folder(f"checkpoints/{checkpoint_name or name}").path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the input unchanged."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new or changed rows. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger such as `processingTime="15 minutes"`."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        with session_settings(self.target.spark, _state_settings(self.target.spark)):
            return (writer.trigger(**trigger) if trigger else writer).start(
                checkpointLocation=self._checkpoint
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class RunningTotalsJob(StreamJob):
    """A job whose `transform` is a stateful aggregation. The latest totals for each key are upserted into the table."""

    def __init__(self, target: Target, name: str, keys: Sequence[str]):
        super().__init__(target, name)
        self._totals = KeyedTable(self.table, keys, [descending_sort_key("batch_id")])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("batch_id")
