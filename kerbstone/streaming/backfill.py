"""Backfill a streaming job by replaying historical deliveries."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.dates import seconds_between
from kerbstone.session import map_concurrently
from kerbstone.storage.folder import Folder, TempFolder
from kerbstone.streaming.job import StreamJob

DEFAULT_N_DELIVERIES = 3

_CUTOFFS_FILE = "cutoffs.json"


def backfill(
    job: StreamJob, source: str, n_deliveries: int = DEFAULT_N_DELIVERIES
) -> DataFrame:
    """Replay the source tables of a job's feeds in `landed_at` order and return the job's result.

    After each delivery, the job resumes from its checkpoint, processes the available data and stops. A table is
    backfilled only once: a rerun replays just the deliveries left over from an interrupted run.
    """
    spark = job.target.spark
    backfill_dir = Folder(spark, f"{job.table.path}/_backfill")
    dfs = {feed.table: feed.past_deliveries(spark, source) for feed in job.feeds}
    if not backfill_dir.has(_CUTOFFS_FILE):
        backfill_dir.create_text(
            _CUTOFFS_FILE,
            json.dumps(
                _compute_quantile_cutoffs(dfs[job.feeds[0].table], n_deliveries)
            ),
        )
    cutoffs = json.loads(backfill_dir.read_text(_CUTOFFS_FILE))

    staging_dir = TempFolder(spark, backfill_dir.path)
    try:
        map_concurrently(
            spark,
            lambda name: _write_deliveries(
                dfs[name], cutoffs, Folder(spark, staging_dir / name)
            ),
            dfs,
        )
        for delivery_id in map(str, range(len(cutoffs) + 1)):
            for name in dfs:
                if not backfill_dir.has(f"{name}/{delivery_id}"):
                    Folder(spark, backfill_dir / name).move_in(
                        staging_dir / f"{name}/delivery={delivery_id}", delivery_id
                    )
            job.catch_up(
                *(feed.read(spark, backfill_dir / feed.table) for feed in job.feeds)
            )
    finally:
        staging_dir.remove()
    return job.read()


def _arrival_epoch_seconds() -> Column:
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), "landed_at")


def _compute_quantile_cutoffs(df: DataFrame, n_deliveries: int) -> list[int]:
    """Return the arrival time cutoffs that split a table into deliveries of roughly equal size."""
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    return (
        df.agg(F.percentile_approx(_arrival_epoch_seconds(), quantiles, 100)).first()[0]
        or []
    )[:-1]


def _write_deliveries(df: DataFrame, cutoffs: list[int], folder: Folder) -> None:
    """Write `df` partitioned by delivery in a single pass. A delivery with no rows gets an empty Parquet file."""
    delivery_id = sum(
        ((_arrival_epoch_seconds() > cutoff).cast("int") for cutoff in cutoffs),
        F.lit(0),
    )
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        folder.path
    )
    for partition in (f"delivery={i}" for i in range(len(cutoffs) + 1)):
        if not folder.has(partition):
            df.limit(0).write.parquet(folder / partition)
