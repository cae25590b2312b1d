"""Test incremental sync of a landing folder with late-arriving, deleted and restored files."""

from pathlib import Path

import pytest

from kerbstone.errors import MissingInputError
from kerbstone.plans.loading import folder_sync
from kerbstone.plans.loading.folder_sync import sync_warehouse
from kerbstone.warehouse.model import DATE, PREMISES, TERRACE
from tests.support import collect_sorted_rows, write_files

HEADER = b"id_local;rotulo;fecha_dec_lic"
TERRACES_1 = {"Terrazas_1.csv": [b"id_local;id_terraza", b"1;10"]}
TERRACES_2 = {"Terrazas_2.csv": [b"id_local;id_terraza", b"2;20"]}
FIRST_BATCH = {"Licencias_Locales_1.csv": [HEADER, b"1;Bar;1/1/2001", b"1;Bar;soon"]}
SECOND_BATCH = {
    "Licencias_Locales_2.csv": [HEADER, b"1;Bar;1/1/2002", b"2;Sol;1/1/2003"]
}


def test_sync_handles_late_arriving_and_deleted_files(
    spark, tmp_path_factory, target, monkeypatch
):
    def sync(files: dict) -> list[tuple]:
        facts_df = sync_warehouse(
            spark, write_files(tmp_path_factory.mktemp("landing"), files), target.path
        )
        return collect_sorted_rows(
            facts_df.selectExpr(
                "id_terraza", "year(fecha)", "licence_file", "licence_line_no"
            )
        )

    def read_dimension(dimension, *columns: str) -> list[tuple]:
        return collect_sorted_rows(target.table(dimension.name).read().select(*columns))

    def list_stored_files() -> set[Path]:
        return {
            path for path in Path(target.path).rglob("*") if path.parent.name != "log"
        }

    (first_file,), (second_file,) = FIRST_BATCH, SECOND_BATCH
    assert sync(TERRACES_1 | TERRACES_2 | SECOND_BATCH) == [
        (10, 2002, second_file, 2),
        (20, 2003, second_file, 3),
    ]
    date_key_by_year = dict(read_dimension(DATE, "anio", "id_fecha"))

    # Files that are already loaded are not reparsed, so changes to their contents are ignored.
    backfilled_files = TERRACES_1 | TERRACES_2 | FIRST_BATCH | {second_file: [HEADER]}
    assert sync(backfilled_files) == [
        (10, 2001, first_file, 2),
        (20, 2003, second_file, 3),
    ]
    assert read_dimension(DATE, "anio", "id_fecha") == [
        (2001, 3),
        (2003, date_key_by_year[2003]),
    ]
    assert collect_sorted_rows(
        target.quarantine("licences").read().select("reason")
    ) == [("unreadable fecha_dec_lic",)]

    files_before = list_stored_files()
    sync(backfilled_files)
    with pytest.raises(MissingInputError, match="Licencias_Locales"):
        sync(TERRACES_1)
    assert list_stored_files() == files_before

    def simulate_crash(*_) -> None:
        raise ConnectionError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(folder_sync, "_remake_facts", simulate_crash)
        sync(TERRACES_1 | SECOND_BATCH)
    assert sync(TERRACES_1 | SECOND_BATCH) == [(10, 2002, second_file, 2)]
    assert read_dimension(DATE, "anio", "id_fecha", "load_run") == [(2002, 4, 3)]
    assert (
        read_dimension(TERRACE, "id_terraza"),
        read_dimension(PREMISES, "rotulo"),
    ) == ([(10,)], [("bar",)])
    assert target.quarantine("licences").read().count() == 0
