"""Test that a release matches the standalone job outputs and prepares each register only once."""

from pathlib import Path

import pytest
from pyspark import StorageLevel

from kerbstone.plans.cleaning.datasets import (
    clean_books,
    dedup_licences,
    prepare_terraces,
)
from kerbstone.plans.cleaning.integration import integrate_licences_terraces
from kerbstone.plans.cleaning.release import publish_release, build_release_datasets
from kerbstone.plans.reports.areas import area_by_neighbourhood
from kerbstone.registers import books
from kerbstone.storage.scratch import ScratchSpace
from tests.support import collect_sorted_rows, write_source

SINGLE_JOBS = (
    prepare_terraces,
    dedup_licences,
    clean_books,
    integrate_licences_terraces,
    area_by_neighbourhood,
)


def get_persisted_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_join_and_area_report_reuse_persisted_registers(spark, sample, target):
    datasets = build_release_datasets(sample, "licences", target, ScratchSpace(spark))
    terraces_df, licences_df, _, joined_df, areas_df = (
        next(datasets) for _ in SINGLE_JOBS
    )
    assert [Path(path).name for path in joined_df.inputFiles()] == ["terraces.parquet"]
    assert areas_df.inputFiles() == []
    assert (
        terraces_df.storageLevel == licences_df.storageLevel == StorageLevel.DISK_ONLY
    )
    datasets.close()
    assert terraces_df.storageLevel == licences_df.storageLevel == StorageLevel.NONE


def test_join_keeps_null_keys_and_empty_strings_but_drops_rejects_and_duplicates(
    spark, tmp_path, target
):
    terraces = [{"id_local": 1, "superficie_es": "?"}, {"id_local": None}]
    licences = [
        {"id_local": 1},
        {"rotulo": "", "fecha_dec_lic": "?"},
        {"rotulo": ""},
        {"rotulo": ""},
        {"rotulo": None},
    ]
    source = write_source(tmp_path / "in", terraces=terraces, licences=licences)
    publish_release(spark, source, target.path)
    joined_df = target.export("release").read("Licencias_Terrazas_Integradas")
    assert collect_sorted_rows(
        joined_df.select("terrace_row_no", "licence_row_no", "rotulo_y")
    ) == [(2, 3, None), (2, 5, "nan")]


def test_empty_registers_produce_empty_release(spark, empty, target):
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    assert [
        (row.n_rows, row.n_empty)
        for row in publish_release(spark, empty, target.path).collect()
    ] == [(0, 0)] * 5
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids


def test_failed_release_unpersists_prepared_registers(
    spark, sample, target, monkeypatch
):
    def fail(*_):
        raise ConnectionError("simulated crash")

    initial_rdd_ids = get_persisted_rdd_ids(spark)
    monkeypatch.setattr(books, "prepare", fail)
    with pytest.raises(ConnectionError):
        publish_release(spark, sample, target.path)
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids
