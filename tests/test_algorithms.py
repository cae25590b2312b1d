"""Test the iterative and geometric operators, and the jobs that use them, against brute-force implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbstone.operators.components import connected_components
from kerbstone.operators.similarity import find_similar_text_pairs
from kerbstone.operators.spatial import find_blocks_within_radius
from kerbstone.plans.masterdata.near_duplicates import find_near_duplicate_licences
from kerbstone.plans.masterdata.premises import group_premises_by_shared_licence
from kerbstone.plans.quality.validation import clip_area_outliers
from kerbstone.plans.reports.proximity import terrace_zones
from kerbstone.session import create_small_dataframe
from tests.brute_force import (
    cleaned,
    clipping_passes,
    edit_distance,
    groups,
    parse_positive_number,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    overridden,
    records,
    collect_sorted_rows,
    write_source,
)


def test_connected_components_are_exact_with_small_partitions(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (-5, -5), (-1, None)]
    with overridden(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        edges_df = create_small_dataframe(spark, edges, "source bigint, target bigint")
        labelled_nodes = collect_sorted_rows(
            connected_components(edges_df, batches_per_chunk=2)
        )

    nodes_by_component = defaultdict(set)
    for node, component in labelled_nodes:
        nodes_by_component[component].add(node)
    valid_edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    expected = groups({node for edge in valid_edges for node in edge}, valid_edges)
    assert len(labelled_nodes) == len(expected)
    assert all(
        expected[component] == nodes for component, nodes in nodes_by_component.items()
    )


def test_radius_search_is_exact_in_dense_cells(spark):
    rng = random.Random(4)
    sparse_points = [(rng.uniform(-60, 60), rng.uniform(-60, 60)) for _ in range(200)]
    dense_points = [(rng.gauss(5, 4), rng.gauss(5, 4)) for _ in range(300)]
    collinear_points = [(20.0, index / 1000) for index in range(40)]
    points = [
        *sparse_points,
        *dense_points,
        *collinear_points,
        (105.0, 0.0),
        (115.0, 0.0),
        (1e300, 1e300),
    ]
    weighted_points = [(*point, index) for index, point in enumerate(points)]
    points_df = create_small_dataframe(
        spark, weighted_points, "x double, y double, weight bigint"
    )

    blocks_df = find_blocks_within_radius(
        points_df.withColumnRenamed("weight", "probe"),
        points_df,
        10.0,
        {"weight": F.sum},
        max_sites=8,
    )
    expected = [
        (
            probe,
            sum(
                index
                for index, site in enumerate(points)
                if math.dist(point, site) <= 10
            ),
        )
        for probe, point in enumerate(points)
    ]
    assert collect_sorted_rows(blocks_df.groupBy("probe").sum("weight")) == expected


def test_radius_search_aggregates_dense_cluster_into_one_block(spark):
    cluster_df = spark.range(2000).select(
        (F.col("id") / 1000).alias("x"), F.lit(1.0).alias("y"), F.lit(1).alias("n")
    )
    blocks_df = find_blocks_within_radius(
        cluster_df.drop("n"), cluster_df, 50.0, {"n": F.sum}
    )
    assert collect_sorted_rows(blocks_df.groupBy("n").count()) == [(2000, 2000)]


@pytest.mark.parametrize(("max_edits", "short"), [(2, 64), (2, 7), (1, 5)])
def test_similar_text_pairs_match_brute_force(spark, max_edits, short):
    rng = random.Random(5)
    names = {"".join(rng.choices("añ😀", k=rng.randint(1, 13))) for _ in range(150)}
    names |= {f"{'bc' * (len(name) % 2)}restaurante {name[:5]}" for name in names}
    rows = [(1, name) for name in names] + [
        (None, "ab"),
        (None, "ba"),
        (None, "ab"),
        (None, None),
        (3, "ab"),
    ]
    pairs_df = find_similar_text_pairs(
        create_small_dataframe(spark, rows, "id int, name string"),
        ["id"],
        "name",
        max_edits,
        short=short,
    )

    candidates = [(1, *pair) for pair in combinations(sorted(names), 2)] + [
        (None, "ab", "ba")
    ]
    scored_pairs = [
        (*candidate, edit_distance(*candidate[1:])) for candidate in candidates
    ]
    assert_same_rows(
        collect_sorted_rows(pairs_df),
        [pair for pair in scored_pairs if pair[-1] <= max_edits],
    )


def test_near_duplicate_licences(spark, odd, tmp_path):
    names = [
        f"BAR {stem}{number}"
        for stem in ("SOL", "SOLÉ", "LUNA")
        for number in range(12)
    ]
    hot_key_rows = [
        {
            "row_no": 10_000 + n,
            "id_local": 9,
            "ref_licencia": "R" + " " * (n % 2),
            "rotulo": name,
        }
        for n, name in enumerate([*names, "bar  sol1", "Bar Sol1"])
    ]
    rows = records(odd, "licences") + hot_key_rows

    first_row_no_by_key = {}
    for row in sorted(rows, key=lambda row: row["row_no"]):
        first_row_no_by_key.setdefault(
            (row["id_local"], row["ref_licencia"], row["rotulo"]), row["row_no"]
        )
    names_by_licence = defaultdict(list)
    for (id_local, licence, name), row_no in first_row_no_by_key.items():
        if id_local is not None and cleaned(licence) and cleaned(name):
            names_by_licence[id_local, cleaned(licence)].append((row_no, cleaned(name)))
    expected = [
        (row_a, row_b, *licence, edit_distance(name_a, name_b))
        for licence, name_variants in names_by_licence.items()
        for (row_a, name_a), (row_b, name_b) in combinations(name_variants, 2)
        if edit_distance(name_a, name_b) <= 2
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_near_duplicate_licences(spark, write_source(tmp_path, licences=rows))
        ),
        expected,
    )


def test_premises_linked_by_licence(spark, odd):
    rows = records(odd, "licences")
    premises_licences = {
        (row["id_local"], cleaned(row["ref_licencia"]))
        for row in rows
        if row["id_local"] is not None
    }
    edges = [
        (a, b)
        for (a, licence_a), (b, licence_b) in combinations(premises_licences, 2)
        if licence_a and licence_a == licence_b
    ]
    expected = [
        (node, min(group), len(group))
        for node, group in groups(
            {node for node, _ in premises_licences}, edges
        ).items()
    ]
    assert max(size for *_, size in expected) > 2
    assert_same_rows(
        collect_sorted_rows(group_premises_by_shared_licence(spark, odd)), expected
    )


def test_terrace_zones(spark, odd, tmp_path):
    rng = random.Random(6)
    cluster_points = [
        (rng.uniform(1000, 1070), rng.uniform(1000, 1070)) for _ in range(400)
    ]
    collinear_points = [(2000 + 25 * step, 500) for step in range(30)] + [
        (2750.01, 500)
    ]
    extra_rows = [
        {
            "row_no": 10_000 + n,
            "id_terraza": 10_000 - n,
            "coordenada_x_local": str(x),
            "coordenada_y_local": str(y),
            "superficie_es": "2,5",
        }
        for n, (x, y) in enumerate(cluster_points + collinear_points)
    ]
    rows = records(odd, "terraces") + extra_rows

    rows_descending = sorted(rows, key=lambda row: -row["row_no"])
    first_row_by_id = {
        row["id_terraza"]: row
        for row in rows_descending
        if row["id_terraza"] is not None
    }
    points = {
        key: [parse_positive_number(row[f"coordenada_{axis}_local"]) for axis in "xy"]
        for key, row in first_row_by_id.items()
    }
    points = {key: point for key, point in points.items() if all(point)}
    zones = groups(
        points,
        [
            (a, b)
            for a, b in combinations(points, 2)
            if math.dist(points[a], points[b]) <= 25
        ],
    )
    area_by_id = {
        key: parse_positive_number(row["superficie_es"]) or 0.0
        for key, row in first_row_by_id.items()
    }
    area_by_zone = {
        zone: sum(map(area_by_id.get, zone)) for zone in set(zones.values())
    }
    expected = [
        (key, min(zone), len(zone), area_by_zone[zone]) for key, zone in zones.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            terrace_zones(spark, write_source(tmp_path, terraces=rows))
        ),
        expected,
    )


def test_clip_area_outliers(spark, odd, tmp_path):
    areas = [10] * 40 + [11] * 40 + [0.5] + [20 * 10**power for power in range(6)]
    extra_rows = [
        {"row_no": 10_000 + n, "superficie_es": str(area), "mesas_es": 1}
        for n, area in enumerate(areas)
    ]
    rows = records(odd, "terraces") + extra_rows

    by_placement = defaultdict(dict)
    for row in rows:
        if (area := parse_positive_number(row["superficie_es"])) and (
            row["mesas_es"] or 0
        ) > 0:
            by_placement[cleaned(row.get("desc_ubicacion_terraza"))][row["row_no"]] = (
                area / row["mesas_es"]
            )
    expected = [
        (row_no, placement, values[row_no], removed_in_pass)
        for placement, values in by_placement.items()
        for row_no, removed_in_pass in clipping_passes(values).items()
    ]
    assert max(removed_in_pass or 0 for *_, removed_in_pass in expected) >= 5
    assert_same_rows(
        collect_sorted_rows(
            clip_area_outliers(spark, write_source(tmp_path, terraces=rows))
        ),
        expected,
    )
