"""Feed definitions: landing folders that receive register data as Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kerbstone.registers import licences, premises, terraces
from kerbstone.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """The schema of a feed and the source table that holds its historical data."""

    table: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def only(self, *names: str) -> Self:
        """Return a copy of the feed with only `row_no`, `landed_at` and the given columns."""
        return replace(
            self,
            columns={
                name: self.columns[name] for name in ("row_no", "landed_at", *names)
            },
        )

    def past_deliveries(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the feed's columns from its source table."""
        return read_table(spark, source, self.table, self.columns).select(*self.columns)

    def read(self, spark: SparkSession, folder: str, **options: str) -> DataFrame:
        """Stream files from a folder and its subfolders. `options` are passed to Spark's file source."""
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(str(folder))
        )


_DELIVERY_COLUMNS = {
    "row_no": "bigint",
    "source_file": "string",
    "landed_at": "timestamp_ntz",
}

LICENCE_FEED = Feed(
    "licences_next",
    {
        **_DELIVERY_COLUMNS,
        **licences.COLUMNS,
        "aforo": "bigint",
        "canal_solicitud": "string",
        "observaciones": "string",
    },
)
PREMISES_FEED = Feed(
    "premises_next",
    {
        **_DELIVERY_COLUMNS,
        **premises.COLUMNS,
        "num_edificio": "string",
        "fachada_m": "double",
    },
)
TERRACE_FEED = Feed(
    "terrace_snapshots",
    {**_DELIVERY_COLUMNS, "snapshot_month": "int", **terraces.COLUMNS},
)
