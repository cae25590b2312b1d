"""Tests for the outputs that jobs write to their target, in addition to their return values."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbstone.cli import main
from kerbstone.errors import MissingInputError, SchemaError, UnparseableValuesError
from kerbstone.plans.cleaning.datasets import (
    clean_books,
    dedup_licences,
    export_licences_csv,
    prepare_terraces,
)
from kerbstone.plans.cleaning.integration import integrate_licences_terraces
from kerbstone.plans.cleaning.release import DATASETS, publish, read_published_counts
from kerbstone.plans.cleaning.scaling import log_scale_datasets, log_scale_premises
from kerbstone.plans.cleaning.sparse_columns import drop_sparse_columns
from kerbstone.plans.full_run import etl_full_run
from kerbstone.plans.intake.ingest import ingest_premises_csv, ingest_terraces_csv
from kerbstone.plans.quality.reconciliation import join_coverage
from kerbstone.plans.quality.validation import cleaning_run_audit, strict_parse_rejects
from kerbstone.plans.reports.areas import area_by_neighbourhood
from kerbstone.plans.snapshots.changes import upsert_current_licences
from kerbstone.plans.snapshots.consolidation import consolidate_licences
from tests.support import (
    read_csv_records,
    collect_sorted_rows,
    read_sample_table,
    write_files,
    write_source,
)


def test_full_run_preserves_extra_columns_feeds_downstream_jobs_and_keeps_data_on_missing_input(
    spark, tmp_path, target
):
    files = {
        "Terrazas.csv": [b"id_local;m.2", b"1;5"],
        "Locales.csv": [b"id_local", b"1"],
        "Licencias_Locales.csv": [b"id_local;Codigo_Lote", b"1;a", b"1;b", b"1;b"],
        "books.json": [
            b'{"summary": "Un  MAR", "published": {"$date": "2020"}, "shelf": %d}' % n
            for n in (1, 2)
        ],
    }
    source = write_files(tmp_path / "in", files)
    etl_full_run(spark, source, target.path)
    assert collect_sorted_rows(
        target.table("licences_merged").read().select("codigo_lote")
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        target.table("books_merged").read().select("other_fields")
    ) == [('{"shelf":1}',), ('{"shelf":2}',)]

    with pytest.raises(MissingInputError):
        etl_full_run(
            spark, write_files(tmp_path / "wrong", {"readme.txt": [b"x"]}), target.path
        )
    assert target.table("fact_licencias_terrazas").read().count() == 1

    write_files(tmp_path / "in", {"Locales_later.csv": [b"id_local", b"2"]})
    ingest_premises_csv(spark, source, target.path)
    assert log_scale_premises(spark, target.path).count() == 2
    ingest_terraces_csv(spark, source, target.path)
    assert prepare_terraces(spark, target.path).count() == 1
    books_df = clean_books(spark, target.path).select("long_description", "pub_info")
    assert collect_sorted_rows(books_df) == [("un mar", '{"date_text":"2020"}')] * 2


def test_prepare_terraces_drops_only_unneeded_sparse_columns(spark, tmp_path, target):
    terraces = [
        {"hora_cierre": "01:00", "observaciones": "x"},
        {"hora_cierre": "00:00"},
        {},
        {"superficie_es": "s/d"},
    ]
    assert (
        prepare_terraces(
            spark, write_source(tmp_path / "in", terraces=terraces), target.path
        ).count()
        == 3
    )
    exported_columns = set(target.export("terraces_prepared").read().columns)
    assert {"hora_cierre", "cod_postal"} <= exported_columns and not {
        "observaciones",
        "mesas_ra",
    } & exported_columns
    rejected_df = (
        target.quarantine("terraces").read().select("row_no", "superficie_es", "reason")
    )
    assert collect_sorted_rows(rejected_df) == [(4, "s/d", "unreadable superficie_es")]


def test_dedup_rejects_invalid_rows_first_and_logs_counts(spark, tmp_path, target):
    source = write_source(
        tmp_path / "in",
        licences=[{"fecha_dec_lic": "soon"}, {}, {}, {}, {"rotulo": ""}],
    )
    assert collect_sorted_rows(
        dedup_licences(spark, source, target.path).select("row_no", "rotulo")
    ) == [(2, None), (5, "")]
    log_df = (
        target.read_log()
        .filter("step = 'dedup_licences'")
        .select("n_rows", "n_rejected", "duplicates_removed")
    )
    assert collect_sorted_rows(log_df) == [(5, 1, 2)]


@pytest.mark.parametrize(
    "job", [prepare_terraces, integrate_licences_terraces, area_by_neighbourhood]
)
def test_schema_error_lists_missing_columns(spark, tmp_path, job):
    source = write_source(tmp_path)
    pq.write_table(
        read_sample_table("terraces").drop(["superficie_es", "desc_barrio_local"]),
        tmp_path / "terraces.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="terraces lacks required columns: desc_barrio_local, superficie_es",
    ):
        job(spark, source)


def test_area_report_is_exported_as_sorted_csv(spark, sample, target):
    area_by_neighbourhood(spark, sample, target.path)
    names = [
        record["desc_barrio_local"]
        for record in read_csv_records(target.export("area_by_neighbourhood").path)
    ]
    assert len(names) > 1 and names == sorted(names)


def test_export_atomically_overwrites_previous_export(spark, sample, tmp_path, target):
    export_licences_csv(spark, sample, target.path)
    updated_source = write_source(
        tmp_path / "in", licences=[{"rotulo": "NA", "observaciones": ""}]
    )
    export_licences_csv(spark, updated_source, target.path)
    assert collect_sorted_rows(
        target.export("licences").read().select("rotulo", "observaciones")
    ) == [("NA", None)]
    with pytest.raises(Exception, match="last row"):
        target.export("licences").replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "last row").isNull())
        )
    assert [
        record["rotulo"] for record in read_csv_records(f"{target.path}/exports")
    ] == ["NA"]


def test_release_is_replaced_atomically(spark, target):
    def read_published_records() -> list[list[dict]]:
        return [
            read_csv_records(f"{target.path}/exports/release/{dataset}")
            for dataset in DATASETS
        ]

    publish([spark.range(1)] * 5, target)
    with pytest.raises(ValueError, match="shorter"):
        publish([spark.range(1, 2)] * 2, target)
    assert read_published_records() == [[{"id": "0"}]] * 5
    publish([spark.range(2, 3)] * 5, target)
    assert read_published_records() == [[{"id": "2"}]] * 5


def test_publish_splits_wide_dataset_into_files_for_parallel_reads(spark, target):
    wide_df = spark.range(120_000, numPartitions=1).select(
        *(F.lit(1).alias(f"c{i}") for i in range(40))
    )
    publish([wide_df, *[spark.range(1)] * 4], target)
    files = Path(target.export("release").path, DATASETS[0]).glob("*.csv")
    assert sorted(len(path.read_text().splitlines()) - 1 for path in files) == [
        20_000,
        50_000,
        50_000,
    ]
    assert (DATASETS[0], 120_000, 0) in collect_sorted_rows(
        read_published_counts(target)
    )


def test_dense_tables_contain_all_rows_and_retained_columns(spark, sample, target):
    column_report = collect_sorted_rows(
        drop_sparse_columns(spark, sample, target.path).filter("dataset = 'licences'")
    )
    dense_df = target.table("licences_dense").read()
    assert set(dense_df.columns) == {"row_no"} | {
        name for _, name, _, _, is_retained in column_report if is_retained
    }
    assert dense_df.count() == len(read_sample_table("licences"))


def test_dataset_without_dense_numeric_columns_has_no_scaled_values(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path / "in",
        books=[{"title": "Atlas"}],
        licences=[{"coordenada_x_local": "?"}],
    )
    assert collect_sorted_rows(log_scale_datasets(spark, source, target.path)) == [
        ("licences", 1, "coordenada_x_local", None)
    ]
    assert target.table("books_log_scaled").read().columns == [
        "row_no",
        "source_file",
        "title",
    ]


def test_consolidation_reports_row_counts_per_source(spark, tmp_path, target):
    source = write_source(
        tmp_path / "in",
        licences=[{}],
        licences_next=[{"source_file": name} for name in "aab"],
    )
    assert consolidate_licences(spark, source, target.path).count() == 1
    source_counts = collect_sorted_rows(target.table("licences_merged_sources").read())
    assert source_counts == [
        ("licences", None, 1),
        ("licences_next", "a", 2),
        ("licences_next", "b", 1),
    ]


def test_snapshot_upsert_is_idempotent(spark, sample, target):
    first_df, second_df = (
        upsert_current_licences(spark, sample, target.path) for _ in range(2)
    )
    assert collect_sorted_rows(second_df.drop("outcome")) == collect_sorted_rows(
        first_df.drop("outcome")
    )
    assert collect_sorted_rows(second_df.select("outcome").distinct()) == [
        ("retained",),
        ("unchanged",),
    ]


def test_each_audit_is_appended_to_run_log(spark, sample, target):
    for _ in range(2):
        cleaning_run_audit(spark, sample, target.path)
    assert [
        n_rows
        for _, n_rows in collect_sorted_rows(
            target.table("cleaning_runs").read().groupBy("run_at").count()
        )
    ] == [4, 4]


def test_strict_mode_fails_only_on_fatal_parse_errors(spark, tmp_path, target):
    nonfatal_source = write_source(
        tmp_path / "harmless", premises=[{"coordenada_x_local": "?"}]
    )
    assert (
        strict_parse_rejects(spark, nonfatal_source, target.path, strict=True).count()
        == 1
    )
    with pytest.raises(UnparseableValuesError):
        fatal_source = write_source(
            tmp_path / "fatal", terraces=[{"superficie_es": "?"}]
        )
        strict_parse_rejects(spark, fatal_source, target.path, strict=True)
    assert collect_sorted_rows(target.table("unreadable_values").read()) == [
        ("terraces", 1, "superficie_es", "?", True)
    ]


def test_cli_lists_and_runs_jobs_and_reports_failures(spark, odd, target, capsys):
    assert main(["list"]) == 0
    assert "etl_full_run" in capsys.readouterr().out
    assert main(["run", "area_extremes", odd, "--target", target.path]) == 0
    assert target.table("area_extremes").read().count() == 2
    assert main(["run", "strict_parse_rejects", odd, "--set", "strict=true"]) == 1
    assert "cannot be read" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "area_extremes", odd, "--set", "strict=true"])
