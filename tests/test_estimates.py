"""Test that sketch-based estimates stay within their error bounds."""

from collections import defaultdict

import pytest

from kerbstone.plans.quality.estimates import (
    approx_area_quantiles,
    approx_dimension_sizes,
    approx_hot_premises,
)
from tests.brute_force import cleaned, parse_positive_number
from tests.support import records, collect_sorted_rows, get_sample_folder, write_source


def test_distinct_counts_are_within_five_percent(spark):
    source = get_sample_folder("sf0.1")
    tables = {name: records(source, name) for name in ("licences", "licences_next")}
    tables["both"] = tables["licences"] + tables["licences_next"]
    estimates = collect_sorted_rows(approx_dimension_sizes(spark, source))
    assert len(estimates) == 9
    for dataset, column, n_values, estimate in estimates:
        values = [
            cleaned(str(row[column]))
            for row in tables[dataset]
            if row[column] is not None
        ]
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_distinct_counts_include_blanks_and_exclude_nulls(spark, tmp_path):
    source = write_source(
        tmp_path, licences=[{"rotulo": ""}, {"rotulo": " "}, {"rotulo": "A"}, {}]
    )
    combined_df = (
        approx_dimension_sizes(spark, source).filter("dataset = 'both'").drop("dataset")
    )
    assert collect_sorted_rows(combined_df) == [
        ("id_local", 0, 0),
        ("ref_licencia", 0, 0),
        ("rotulo", 3, 2),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_quantile_rank_error_is_within_one_percent(spark, odd, large):
    source = get_sample_folder("sf0.1") if large else odd
    areas_by_district = defaultdict(list)
    for row in records(source, "terraces"):
        if area := parse_positive_number(row["superficie_es"]):
            areas_by_district[cleaned(row["desc_distrito_local"])].append(area)
    estimates = collect_sorted_rows(approx_area_quantiles(spark, source))
    assert {row[:2] for row in estimates} == {
        (district, len(areas)) for district, areas in areas_by_district.items()
    }
    for district, n_areas, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in areas_by_district[district]
            assert (
                sum(area < estimate for area in areas_by_district[district]) / n_areas
                <= probability + 0.01
            )
            assert (
                sum(area <= estimate for area in areas_by_district[district]) / n_areas
                >= probability - 0.01
            )


def test_hot_premises_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts_by_id = {2**62 + 1: 30_000, -2: 1_000, -3: 499, None: 5_000}
    ids = [
        *range(68_501),
        *(id_local for id_local, count in counts_by_id.items() for _ in range(count)),
    ]
    source = write_source(
        tmp_path, licences=[{"id_local": key} for key in reversed(ids)]
    )
    hot_premises = collect_sorted_rows(approx_hot_premises(spark, source))
    assert [(id_local, total) for id_local, _, total in hot_premises] == [
        (-2, 100_000),
        (2**62 + 1, 100_000),
    ]
    assert all(
        abs(estimate - counts_by_id[id_local]) <= 250
        for id_local, estimate, _ in hot_premises
    )
