import pytest

from kerbstone.errors import SchemaError, StorageError, UnresolvedFactsError
from kerbstone.plans.loading.inputs import read_batch
from kerbstone.plans.loading.integrity import check_warehouse_integrity
from kerbstone.sources.tables import read_tables
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.warehouse.batch import FactBatch
from kerbstone.warehouse.model import DATE, FACT_TABLE, LICENCE, TERRACE
from kerbstone.warehouse.resumable import LOAD_ORDER, ResumableLoad
from kerbstone.warehouse.store import Warehouse
from tests.support import collect_sorted_rows, write_source


def licence(
    licence_ref: str, trade_name: str, decision_date: str | None = "1/2/2021"
) -> dict:
    return {
        "id_local": 1,
        "ref_licencia": licence_ref,
        "rotulo": trade_name,
        "fecha_dec_lic": decision_date,
    }


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory) -> tuple[FactBatch, FactBatch]:
    """Return two snapshot batches in which case variants of a trade name yield two and three duplicate facts, respectively."""
    source = write_source(
        tmp_path_factory.mktemp("snapshots"),
        terraces=[{"id_terraza": 7, "id_local": 1, "superficie_es": "10,5"}],
        licences=[
            licence("A", "Bar"),
            licence("A", "BAR"),
            licence("Gone", "Bar", None),
        ],
        licences_next=[
            *(licence("A", name) for name in ("Bar", "BAR", "bar")),
            licence("New", "Bar", "10/10/1582"),
        ],
    )
    return tuple(
        read_batch(spark, source, name, ScratchSpace(spark))
        for name in ("licences", "licences_next")
    )


def test_refresh_preserves_surrogate_keys_and_appends_only_new_facts(target, batches):
    warehouse, (first_batch, second_batch) = Warehouse(target), batches
    assert warehouse.refresh(first_batch) == 3
    initial_members = collect_sorted_rows(warehouse.members(LICENCE))
    assert (warehouse.refresh(second_batch), warehouse.refresh(second_batch)) == (2, 0)
    assert collect_sorted_rows(warehouse.members(LICENCE)) == [
        *initial_members,
        (3, "new", "nan", "nan", 2),
    ]
    facts_df = warehouse.facts().select("ref_licencia", "load_run")
    assert collect_sorted_rows(facts_df) == [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("gone", 1),
        ("new", 2),
    ]

    assert warehouse.load(second_batch) == warehouse.facts().count() == 4
    assert warehouse.members(TERRACE).count() == 1


def test_compaction_keeps_load_run_numbers_contiguous(spark, target, monkeypatch):
    monkeypatch.setattr("kerbstone.storage.table.MAX_PARTS", 2)
    warehouse = Warehouse(target)
    for i in range(4):
        warehouse.extend(
            TERRACE, spark.range(i, i + 1).select(*["id"] * 5).toDF(*TERRACE.attributes)
        )
    assert collect_sorted_rows(warehouse.members(TERRACE).select("load_run")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_publish_rejects_entire_batch_on_missing_dimension_member(target, batches):
    warehouse, (first_batch, second_batch) = Warehouse(target), batches
    warehouse.load(first_batch)
    initial_version = warehouse.fact_table.version()
    with pytest.raises(UnresolvedFactsError, match="1 facts"):
        warehouse.publish(second_batch, "may")
    assert warehouse.fact_table.version() == initial_version
    rejected_df = (
        target.quarantine(FACT_TABLE).read().select("licence_row_no", "reason")
    )
    assert collect_sorted_rows(rejected_df) == [
        (4, "no member in dim_fecha, dim_licencia")
    ]


def test_publish_is_idempotent_per_batch_name(target, batches):
    warehouse, batch = Warehouse(target), batches[0]
    warehouse.extend_dimensions(batch)
    assert [warehouse.publish(batch, "april") for _ in range(2)] == [3, 3]
    assert warehouse.facts().count() == 3


def test_resumed_load_finishes_without_rewriting_completed_tables(target, batches):
    batch = batches[0]
    first_attempt = ResumableLoad(Warehouse(target), "april").attempt(batch)
    assert [next(first_attempt) for _ in range(4)] == list(LOAD_ORDER[:4])
    assert not target.table(TERRACE.name).exists()
    completed_versions = [target.table(name).version() for name in LOAD_ORDER[:3]]

    resumed_load = ResumableLoad(Warehouse(target), "april")
    assert resumed_load.finish(batch) == list(LOAD_ORDER[3:])
    assert resumed_load.finish(batch) == []
    assert [
        target.table(name).version() for name in LOAD_ORDER[:3]
    ] == completed_versions
    assert [resumed_load.finished_in(name) for name in LOAD_ORDER] == [1, 1, 1, 2, 2, 2]
    assert collect_sorted_rows(Warehouse(target).facts().select("ref_licencia")) == [
        ("a",),
        ("a",),
        ("gone",),
    ]


def test_integrity_check_passes_valid_load_and_detects_corruption(spark, odd, target):
    def collect_violations() -> list[tuple]:
        return collect_sorted_rows(
            check_warehouse_integrity(spark, odd, target.path).filter(
                "n_violations > 0 AND is_error"
            )
        )

    with pytest.raises(StorageError):
        collect_violations()
    Warehouse(target).load(read_batch(spark, odd, scratch=ScratchSpace(spark)))
    assert collect_violations() == []
    date_table = target.table(DATE.name)
    licence_table = target.table(LICENCE.name)
    n_orphans = target.table(FACT_TABLE).read().filter("id_fecha = 1").count()
    date_table.replace(date_table.read().filter("id_fecha > 1"))
    licence_table.append(licence_table.read().filter("id_licencia <= 2"))
    assert collect_violations() == [
        ("dim_fecha", "facts without a member", n_orphans, True),
        ("dim_licencia", "repeated keys", 2, True),
        ("dim_licencia", "repeated members", 2, True),
    ]


def test_schema_error_lists_missing_columns(spark, sample):
    terraces_df, licences_df = read_tables(
        spark, sample, "terraces", "licences"
    ).values()
    with pytest.raises(
        SchemaError, match="terraces lacks required columns: cod_postal, mesas_es"
    ):
        FactBatch.of(terraces_df.drop("mesas_es", "cod_postal"), licences_df)
