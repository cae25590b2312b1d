"""Tests for late-arriving files, duplicate deliveries and restarts. Full results are checked against SQL elsewhere."""

from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbstone.plans.loading.integrity import check_warehouse_integrity
from kerbstone.sources.families import LICENCES
from kerbstone.sources.tables import read_table
from kerbstone.streaming.backfill import backfill
from kerbstone.streaming.feeds import LICENCE_FEED, PREMISES_FEED, TERRACE_FEED, Feed
from kerbstone.streaming.files import SnapshotIngestJob
from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.licences import (
    LicenceDeduplicationJob,
    IntakeQualityJob,
    LicenceConsolidationJob,
    stream_intake_quality,
)
from kerbstone.streaming.terraces import AreaReportJob, CurrentTerracesJob
from kerbstone.streaming.waiting import LicencePremisesJoinJob
from kerbstone.streaming.warehouse import WarehouseLoadJob
from kerbstone.warehouse.model import DATE
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    read_sample_table,
    write_files,
    write_source,
)

NOON = datetime(2022, 4, 2, 12)


class LandingFolder:
    """A landing directory that serves as the streaming file source for a feed."""

    def __init__(self, spark, parent_dir: Path, feed: Feed):
        self._folder = parent_dir / feed.table
        self._schema = read_sample_table(feed.table).schema
        self._folder.mkdir()
        self.stream = feed.read(spark, self._folder)

    def land(self, *rows: dict) -> None:
        staging_path = self._folder / ".arriving"
        pq.write_table(pa.Table.from_pylist(list(rows), self._schema), staging_path)
        staging_path.rename(self._folder / f"{uuid4().hex}.parquet")


@pytest.fixture
def licences(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path, LICENCE_FEED)


@pytest.fixture
def terraces(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path, TERRACE_FEED)


def simulate_crash_before_commit(job: StreamJob, run_job) -> None:
    """Fail a run after it writes a micro-batch but before the checkpoint commit, so a restart replays the batch."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise ConnectionError("simulated crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        monkeypatch.setattr(job, "store", store_then_fail)
        run_job()


def test_consolidation_removes_late_arriving_duplicates(target, licences):
    job = LicenceConsolidationJob(target)
    licences.land(
        {"row_no": 1, "rotulo": "Bar"}, {"row_no": 2, "rotulo": "Bar"}, {"row_no": 3}
    )
    simulate_crash_before_commit(job, lambda: job.catch_up(licences.stream))
    licences.land(
        {"row_no": 4, "rotulo": "Bar"},
        {"row_no": 5, "ref_licencia": "Bar"},
        {"row_no": 6},
    )
    job.catch_up(licences.stream)
    assert collect_sorted_rows(job.read().select("rotulo", "ref_licencia")) == [
        (None, None),
        (None, "Bar"),
        ("Bar", None),
    ]


def test_dedup_keeps_lowest_row_number_when_it_arrives_late(target, licences):
    job = LicenceDeduplicationJob(target)
    invalid_row = {"row_no": 1, "id_local": 1, "fecha_dec_lic": "soon"}
    licences.land(
        {"row_no": 5, "id_local": 1}, {"row_no": 6, "id_local": 2}, invalid_row
    )
    simulate_crash_before_commit(job, lambda: job.catch_up(licences.stream))
    licences.land(
        {"row_no": 2, "id_local": 1}, {"row_no": 7, "id_local": 2}, invalid_row
    )
    job.catch_up(licences.stream)
    assert collect_sorted_rows(job.read().select("row_no", "id_local")) == [
        (2, 1),
        (6, 2),
    ]
    assert collect_sorted_rows(job.rejected.read().select("row_no", "reason")) == [
        (1, "unreadable fecha_dec_lic")
    ]


def test_intake_metrics_do_not_double_count_replayed_batch(target, licences):
    job = IntakeQualityJob(target)
    window_duration = timedelta(minutes=15)
    licences.land({"landed_at": NOON}, {"landed_at": NOON + window_duration})
    simulate_crash_before_commit(job, lambda: job.catch_up(licences.stream))
    licences.land({"landed_at": NOON + window_duration - timedelta(microseconds=1)})
    job.catch_up(licences.stream)
    assert collect_sorted_rows(job.read().select("window_start", "n_rows")) == [
        (NOON, 2),
        (NOON + window_duration, 1),
    ]


def test_stale_snapshot_does_not_overwrite_newer_data_in_running_stream(
    target, terraces
):
    job = CurrentTerracesJob(target)
    query = job.start(terraces.stream)
    try:
        for row_no, month, n_tables in [(9, 202204, None), (1, 202107, 4)]:
            terraces.land(
                {
                    "id_terraza": 1,
                    "row_no": row_no,
                    "snapshot_month": month,
                    "mesas_es": n_tables,
                }
            )
            query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up(terraces.stream)
    assert collect_sorted_rows(job.read().select("snapshot_month", "mesas_es")) == [
        (202204, None)
    ]


def test_area_report_deduplicates_rows_across_batches(target, terraces):
    job = AreaReportJob(target)
    row = {
        "row_no": 1,
        "snapshot_month": 202107,
        "desc_barrio_local": "Sol",
        "superficie_es": "1,5",
    }
    terraces.land(row, row)
    job.catch_up(terraces.stream)
    assert collect_sorted_rows(job.read()) == [(202107, "Sol", 1, 3.0)]
    terraces.land(row, {**row, "row_no": 2})
    simulate_crash_before_commit(job, lambda: job.catch_up(terraces.stream))
    job.catch_up(terraces.stream)
    assert collect_sorted_rows(job.read()) == [(202107, "Sol", 2, 6.0)]


def test_unmatched_licences_join_earliest_premises_record_once_available(
    spark, tmp_path, target, licences
):
    job = LicencePremisesJoinJob(target)
    premises = LandingFolder(spark, tmp_path, PREMISES_FEED)

    def run_and_collect() -> list[tuple]:
        job.catch_up(licences.stream, premises.stream)
        return collect_sorted_rows(
            job.read().select("row_no", "premises_row_no", "wait_seconds")
        )

    licences.land(
        {"row_no": 1, "id_local": 1, "landed_at": NOON},
        {"row_no": 2, "landed_at": NOON},
    )
    assert run_and_collect() == [(1, None, None), (2, None, None)]
    premises.land(
        {"row_no": 8, "id_local": 1, "landed_at": NOON + timedelta(seconds=1.9)}
    )
    premises.land({"row_no": 7, "landed_at": NOON})
    assert run_and_collect() == [(1, 8, 1), (2, None, None)]
    premises.land({"row_no": 9, "id_local": 1, "landed_at": NOON - timedelta(days=1)})
    assert run_and_collect() == [(1, 9, 0), (2, None, None)]


def test_late_licence_with_lower_row_number_replaces_facts_and_preserves_keys(
    spark, tmp_path, target, licences, monkeypatch
):
    monkeypatch.setattr("kerbstone.warehouse.store.LARGE_DIMENSION", 0)
    source = write_source(
        tmp_path / "source", terraces=[{"id_local": 1}, {"id_local": 1}]
    )
    job = WarehouseLoadJob(target, read_table(spark, source, "terraces"))
    licences.land({"row_no": 5, "id_local": 1, "fecha_dec_lic": "2/2/2022"})
    job.catch_up(licences.stream)
    licences.land({"row_no": 3, "id_local": 1, "fecha_dec_lic": "1/1/2021"})
    simulate_crash_before_commit(job, lambda: job.catch_up(licences.stream))
    job.catch_up(licences.stream)
    facts_df = job.read().select("terrace_row_no", "licence_row_no", "fecha")
    assert collect_sorted_rows(facts_df) == [
        (1, 3, date(2021, 1, 1)),
        (2, 3, date(2021, 1, 1)),
    ]
    assert collect_sorted_rows(
        job.warehouse.members(DATE).select("id_fecha", "anio")
    ) == [(1, 2022), (2, 2021)]

    violations_df = check_warehouse_integrity(spark, source, target.path).filter(
        "n_violations > 0"
    )
    assert (
        collect_sorted_rows(violations_df) == [("dim_fecha", "unused keys", 1, False)]
        and not job.warehouse.fact_table.exists()
    )


def test_raw_files_are_ingested_once_using_per_file_headers(tmp_path, target):
    source_dir = write_files(
        tmp_path / "in",
        {"Licencias_Locales_1.csv": [b"id_local;rotulo", b"1;Bar", b"1;Bar;x"]},
    )
    job = SnapshotIngestJob(target, source_dir, LICENCES)
    job.catch_up(job.arrivals())
    next_files = {
        "Licencias_Locales_1.csv": [b"id_local", b"99"],
        "Licencias_Locales_2.csv": [b"rotulo;id_local", b"Bar;1", b"Bar;2"],
        "Copia_Licencias_Locales_2.csv": [b"id_local", b"98"],
    }
    write_files(tmp_path / "in", next_files)
    job.catch_up(job.arrivals())
    assert collect_sorted_rows(job.read().select("id_local", "rotulo")) == [
        ("1", "Bar"),
        ("2", "Bar"),
    ]
    assert collect_sorted_rows(job.rejected.read().select("line_no", "reason")) == [
        (3, "more fields than the header")
    ]


def test_interrupted_backfill_resumes_with_original_delivery_plan(
    spark, sample, target
):
    job = IntakeQualityJob(target)
    simulate_crash_before_commit(job, lambda: backfill(job, sample, n_deliveries=2))
    assert_matches_sql(
        backfill(job, sample, n_deliveries=5), stream_intake_quality, sample
    )
