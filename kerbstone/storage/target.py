"""The layout of a job's output folder."""

import json
import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbstone.storage.export import Export
from kerbstone.storage.folder import Folder
from kerbstone.storage.scratch import get_scratch_root
from kerbstone.storage.table import Table

logger = logging.getLogger("kerbstone")


class Target:
    """An output folder with tables, exports, quarantined rows, models, stream checkpoints and a log.

    Jobs with the same `path` share their results. If no path is given, a new subfolder of the shared
    checkpoint folder is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/")
            if path
            else f"{get_scratch_root(spark)}/runs/{_generate_unique_name()}"
        )
        if not path:
            logger.info("Results are kept in %s", self.path)

    def table(self, name: str) -> Table:
        """Return a Parquet table for downstream jobs."""
        return Table(self.spark, f"{self.path}/tables/{name}")

    def export(self, name: str) -> Export:
        """Return a CSV export for users and external tools."""
        return Export(Folder(self.spark, self.path), name)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for rejected records and their rejection reasons."""
        return Table(self.spark, f"{self.path}/quarantine/{name}")

    def folder(self, name: str) -> Folder:
        """Return a subfolder for metadata."""
        return Folder(self.spark, f"{self.path}/{name}")

    def log(self, step: str, **metrics) -> None:
        """Log the metrics of a step and persist them as a JSON line."""
        line = json.dumps(
            {"step": step, "logged_at": datetime.now(UTC).isoformat(), **metrics}
        )
        logger.info(line)
        self.folder("log").create_text(f"{_generate_unique_name()}.json", line + "\n")

    def read_log(self) -> DataFrame:
        """Read the log as a DataFrame with one row per logged step."""
        return self.spark.read.json(self.folder("log").path)


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
