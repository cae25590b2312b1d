"""Test reports against hand-calculated results on small inputs, and check invariants across jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbstone.plans.cleaning.datasets import prepare_terraces
from kerbstone.plans.cleaning.integration import integrate_licences_terraces
from kerbstone.plans.cleaning.previews import parsed_areas, total_areas
from kerbstone.plans.loading.as_of import load_facts_as_of_decision
from kerbstone.plans.loading.lookups import look_up_licence_keys
from kerbstone.plans.quality.reconciliation import (
    join_coverage,
    shared_column_conflicts,
)
from kerbstone.plans.reports import areas, catalogue, licensing
from kerbstone.session import create_small_dataframe
from kerbstone.sources.tables import read_table
from kerbstone.warehouse.model import DATE, LICENCE
from tests.support import assert_same_rows, records, collect_sorted_rows, write_source

TERRACE_COLUMNS = (
    "id_terraza",
    "id_local",
    "desc_barrio_local",
    "superficie_es",
    "mesas_es",
    "superficie_ra",
)
TERRACES = [
    (1, 1, "Sol", "10", 4, "0,5"),
    (2, 1, " SOL", "30,0", -1, None),
    (3, 2, "Sol", "10", 2, None),
    (3, 2, "Sol", "99", 9, None),
    (4, None, "Luna", "s/d", 1, None),
    (5, 3, "sol", "50", 0, None),
]
LICENCE_COLUMNS = (
    "id_local",
    "ref_licencia",
    "fecha_dec_lic",
    "desc_tipo_situacion_licencia",
)
LICENCES = [
    (1, "A", "5/1/2020", "Concedida"),
    (1, "A", "9/9/2029", "Denegada"),
    (1, "B", "31/12/2020", " DENEGADA"),
    (2, "C", "1/1/2021", "En trámite"),
    (9, "D", "01/01/1900", "Concedida"),
]
SNAPSHOT_COLUMNS = (
    "snapshot_month",
    "id_terraza",
    "id_local",
    "desc_barrio_local",
    "superficie_es",
)
SNAPSHOTS = [
    (202107, 1, 1, "Sol", "5"),
    (202107, 1, 1, "Sol", "7"),
    (202110, 3, 2, "Luna", "1"),
    (202201, 1, 1, "SOL", "8"),
]
LATER_LICENCES = [
    (1, "A", "30/6/2021"),
    (1, "B", "1/7/2021"),
    (1, "C", "1/11/2021"),
    (1, "D", "31/3/2021"),
]
BOOKS = [
    {
        "source_id": "1",
        "authors": ["Ana", " ana"],
        "page_count": 100,
        "categories": ["Mar", "Arte"],
    },
    {"source_id": "1", "authors": ["Luz"], "page_count": 900},
    {"authors": ["Ana", "Eva"], "page_count": 0, "categories": ["mar"]},
    {"authors": ["Eva"], "page_count": 51, "categories": ["Arte"]},
]

EXPECTED_ROWS_BY_JOB = {
    areas.area_by_neighbourhood: [(" SOL", 60.0), ("Sol", 238.0), ("sol", 100.0)],
    areas.area_extremes: [("max", "Sol", 238.0), ("min", " SOL", 60.0)],
    areas.largest_terraces_per_neighbourhood: [
        ("sol", 1, 5, 50.0, 0.5),
        ("sol", 2, 2, 30.0, 0.3),
        ("sol", 3, 1, 10.0, 0.1),
    ],
    areas.neighbourhood_area_trend: [
        ("luna", 202110, 1, 2.0, None, None),
        ("sol", 202107, 1, 10.0, None, None),
        ("sol", 202201, 1, 16.0, 202107, 1.6),
    ],
    licensing.licensed_capacity_by_neighbourhood: [
        ("luna", False, 1, 0.0, 1, 0),
        ("sol", False, 2, 60.0, 2, 0),
        ("sol", True, 2, 40.0, 4, 0),
    ],
    licensing.monthly_licence_decisions: [
        (None, date(2020, 1, 1), 1, 0, 1),
        (None, date(2020, 12, 1), 1, 1, 2),
        (None, date(2021, 1, 1), 1, 0, 2),
    ],
    licensing.latest_licence_per_terrace: [
        *(
            (row_no, row_no, 1, 3, 2, date(2029, 9, 9), "a", "denegada")
            for row_no in (1, 2)
        ),
        *(
            (row_no, 3, 2, 1, 4, date(2021, 1, 1), "c", "en trámite")
            for row_no in (3, 4)
        ),
        (5, 4, None, 0, None, None, None, None),
        (6, 5, 3, 0, None, None, None, None),
    ],
    licensing.warehouse_licence_rollup: [
        (0, None, None, None, 6, 3, 3),
        (1, "nan", None, None, 6, 3, 3),
        (2, "nan", "sol", None, 6, 3, 3),
        (3, "nan", "sol", 2020, 4, 2, 2),
        (3, "nan", "sol", 2021, 2, 1, 1),
    ],
    join_coverage: [
        ("licence_only", 1, 0, 1, 0, 0),
        ("many_to_many", 1, 2, 2, 4, 4),
        ("many_to_one", 1, 2, 1, 2, 2),
        ("terrace_only", 1, 1, 0, 0, 0),
    ],
    catalogue.books_by_author: [("ana", 2, 175, "mar"), ("eva", 2, 126, "arte")],
    load_facts_as_of_decision: [
        (1, 1, 1, date(2021, 6, 30), 202104, 10.0, 4, None),
        (1, 2, 1, date(2021, 6, 30), 202104, 30.0, -1, None),
        (2, 1, 1, date(2021, 7, 1), 202107, 5.0, None, None),
        (3, None, 1, date(2021, 11, 1), 202110, None, None, None),
        (4, None, 1, date(2021, 3, 31), None, None, None, None),
    ],
}


def rows_to_dicts(columns: tuple[str, ...], rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns, row, strict=False)) for row in rows]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("by_hand"),
        terraces=rows_to_dicts(TERRACE_COLUMNS, TERRACES),
        licences=rows_to_dicts(LICENCE_COLUMNS, LICENCES),
        terrace_snapshots=rows_to_dicts(SNAPSHOT_COLUMNS, SNAPSHOTS),
        licences_next=rows_to_dicts(LICENCE_COLUMNS, LATER_LICENCES),
        books=BOOKS,
    )


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_report_matches_expected_rows(spark, source, job):
    assert_same_rows(collect_sorted_rows(job(spark, source)), EXPECTED_ROWS_BY_JOB[job])


def test_duplicate_dimension_members_resolve_to_smallest_key_without_fan_out(
    spark, source
):
    date_rows = [(8, date(2020, 1, 5)), (3, date(2020, 1, 5)), (4, date(2021, 1, 1))]
    licence_rows = [(key, "b", "nan", "denegada") for key in (7, 6)]
    members_by_dimension = {
        DATE: create_small_dataframe(spark, date_rows, "id_fecha bigint, fecha date"),
        LICENCE: spark.createDataFrame(
            licence_rows, [LICENCE.key, *LICENCE.attributes]
        ),
    }
    licences_df = read_table(spark, source, "licences")
    keys_df = look_up_licence_keys(
        licences_df.union(licences_df), members_by_dimension.get
    )
    assert collect_sorted_rows(keys_df) == [
        (1, 3, None),
        (2, None, None),
        (3, None, 6),
        (4, 4, None),
        (5, None, None),
    ]


def test_unparseable_area_is_quarantined_or_raises_in_strict_mode(
    spark, source, target
):
    assert parsed_areas(spark, source, target.path).count() == 5
    assert collect_sorted_rows(
        target.quarantine("terraces").read().select("superficie_es")
    ) == [("s/d",)]
    with pytest.raises(Exception, match="Unreadable value in superficie_es: s/d"):
        parsed_areas(spark, source, strict=True)


def test_total_areas_adds_specified_area_column(spark, source):
    assert collect_sorted_rows(total_areas(spark, source, "superficie_ra"))[:2] == [
        (1, 10.0, 10.5),
        (2, 30.0, None),
    ]


def test_joined_row_count_is_consistent_across_jobs(spark, odd):
    n_pairs = integrate_licences_terraces(spark, odd).count()
    assert join_coverage(spark, odd).agg(F.sum("n_pairs")).first()[0] == n_pairs
    grain_totals_df = (
        licensing.warehouse_licence_rollup(spark, odd).groupBy("grain").sum("n_facts")
    )
    assert collect_sorted_rows(grain_totals_df) == [
        (grain, n_pairs) for grain in range(4)
    ]
    assert {sum(row[1:4]) for row in shared_column_conflicts(spark, odd).collect()} == {
        n_pairs
    }


def test_prepared_terraces_reconcile_with_source_count_and_reported_area(
    spark, odd, target
):
    prepared_df = prepare_terraces(spark, odd, target.path)
    assert prepared_df.count() + target.quarantine("terraces").read().count() == len(
        records(odd, "terraces")
    )
    with_neighbourhood_df = prepared_df.dropna(subset="desc_barrio_local")
    report_df = areas.neighbourhood_totals(spark, odd)
    assert_same_rows(
        *(
            collect_sorted_rows(df.agg(F.sum("superficie_to")))
            for df in (with_neighbourhood_df, report_df)
        )
    )
