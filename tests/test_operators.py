import math

import pytest
from pyspark.sql import functions as F

from kerbstone.errors import SchemaError
from kerbstone.functions.numbers import parse_number
from kerbstone.operators.aggregates import find_min_max_keys, mode_per_key, sum_by
from kerbstone.operators.cleaning import (
    impute_mean,
    log_scale,
    normalise_text,
    parse_or_reject,
)
from kerbstone.operators.duplicates import (
    distinct_rows,
    count_duplicates,
    keep_first,
    multiset_difference,
)
from kerbstone.operators.joins import lookup_surrogate_key
from kerbstone.operators.numbering import number_rows
from kerbstone.operators.snapshots import (
    consolidate,
    align_snapshots,
    union_by_name,
    build_version_history,
)
from kerbstone.operators.sparsity import drop_sparse
from kerbstone.operators.tiling import tiled_join_with_suffixes
from kerbstone.session import create_small_dataframe
from tests.support import NO_COALESCE_CONF, overridden, collect_sorted_rows


@pytest.mark.parametrize(
    ("n_rows", "n_filled", "kept"),
    [(4, 2, True), (4, 1, False), (5, 3, True), (5, 2, False), (0, 0, True)],
)
def test_drop_sparse_keeps_columns_at_least_half_populated(
    spark, n_rows, n_filled, kept
):
    value = F.when(F.col("id") < n_filled, 1.0).when(F.col("id") % 2 == 0, math.nan)
    df = spark.range(n_rows).withColumn("odd.name", value)
    assert ("odd.name" in drop_sparse(df).columns) == kept
    assert "odd.name" in drop_sparse(df, keep=["odd.name"]).columns


def test_rejected_rows_include_raw_value_and_reason(spark):
    df = create_small_dataframe(spark, [("1,5",), (None,), ("x",)], "area string")
    accepted_df, rejected_df = parse_or_reject(df, "area", parse_number)
    assert collect_sorted_rows(accepted_df) == [(None,), (1.5,)]
    assert collect_sorted_rows(rejected_df) == [("x", "unreadable area")]


def test_log_scale_skips_excluded_and_non_numeric_columns(spark):
    df = create_small_dataframe(
        spark, [(1, 1, "1")], "id int, size bigint, label string"
    )
    assert collect_sorted_rows(log_scale(df, exclude=["id"])) == [(1, math.log(2), "1")]


@pytest.mark.parametrize(
    ("pages", "filled"),
    [
        ([0, 100, 201, None], [None, 100, 150, 201]),
        ([0, 0], [0, 0]),
        ([0, -1, -2], [-2, -1, -1]),
        ([0, 2**63 - 1, 2**63 - 3], [2**63 - 3, 2**63 - 2, 2**63 - 1]),
    ],
)
def test_impute_mean_replaces_zeros_with_truncated_mean(spark, pages, filled):
    df = create_small_dataframe(spark, [(count,) for count in pages], "pages bigint")
    assert [
        count for (count,) in collect_sorted_rows(impute_mean(df, "pages"))
    ] == filled


def test_normalise_text_serialises_nested_values_and_is_idempotent(spark):
    rows = [(" A ", ["X", None], {"a": None, "b": 2}, 1), (None, None, None, None)]
    df = create_small_dataframe(
        spark, rows, "t string, l array<string>, s struct<a:int,b:int>, n int"
    )
    normalised_df = normalise_text(df, "nan")
    assert collect_sorted_rows(normalised_df) == [
        ("a", '["x",null]', '{"b":2}', 1),
        ("nan", "nan", "nan", None),
    ]
    assert collect_sorted_rows(
        normalise_text(normalised_df, "nan")
    ) == collect_sorted_rows(normalised_df)


def test_deduplication_keeps_entire_first_row_per_raw_key(spark):
    rows = [(2, None, "x"), (1, None, None), (3, "A", "y"), (4, "a", "z")]
    df = create_small_dataframe(spark, rows, "n int, name string, note string")
    assert collect_sorted_rows(keep_first(df.repartition(3), ["name"], ["n"])) == [
        (1, None, None),
        (3, "A", "y"),
        (4, "a", "z"),
    ]
    assert collect_sorted_rows(count_duplicates(df, ["name"])) == [(4, 3, 1)]


def test_distinct_rows_ignores_map_entry_order(spark):
    maps_df = spark.sql(
        "VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)), (map('a', 2))"
    )
    assert distinct_rows(maps_df).count() == 2


def test_multiset_difference_subtracts_row_occurrences(spark):
    incoming_df = create_small_dataframe(
        spark, [("a",)] * 9 + [("b",)] + [(None,)] * 3, "name string"
    )
    stored_df = create_small_dataframe(
        spark, [("a",)] * 2 + [("b",)] * 2 + [(None,), ("c",)], "name string"
    )
    assert (
        collect_sorted_rows(
            multiset_difference(incoming_df, stored_df, copies_per_task=3)
        )
        == [(None,)] * 2 + [("a",)] * 7
    )


def test_tiled_join_is_many_to_many_null_safe_and_adds_suffixes(spark):
    left_df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id int, name string"
    )
    right_df = create_small_dataframe(
        spark, [(1, "x"), (1, "y"), (1, "z"), (None, "w")], "id int, name string"
    )
    joined_df = tiled_join_with_suffixes(left_df, right_df, ["id"])
    assert joined_df.columns == ["id", "name_x", "name_y"]
    assert collect_sorted_rows(joined_df) == [(None, "c", "w")] + [
        (1, a, b) for a in "ab" for b in "xyz"
    ]


def test_lookup_returns_smallest_surrogate_key_without_fan_out(spark):
    dimension_df = create_small_dataframe(
        spark, [(5, "a"), (3, "a"), (4, None)], "key int, name string"
    )
    df = create_small_dataframe(spark, [("a",), (None,), ("new",)], "name string")
    assert collect_sorted_rows(
        lookup_surrogate_key(df, dimension_df, ["name"], "key")
    ) == [(None, 4), ("a", 3), ("new", None)]


def test_sum_by_skips_missing_keys_and_values(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1.0), ("a", math.nan), ("b", None), (None, 5.0)],
        "key string, area double",
    )
    assert collect_sorted_rows(sum_by(df, "key", "area")) == [("a", 1.0), ("b", 0.0)]
    with pytest.raises(SchemaError, match="district, size"):
        sum_by(df, "district", "size")


def test_find_min_max_keys_breaks_near_ties_by_smallest_key(spark):
    df = create_small_dataframe(
        spark,
        [("b", 2.00001), ("a", 2.0), ("d", 0.99999), ("c", 1.0)],
        "key string, area double",
    )
    assert collect_sorted_rows(find_min_max_keys(df, "key", "area")) == [
        ("max", "a", 2.0),
        ("min", "c", 1.0),
    ]
    assert collect_sorted_rows(find_min_max_keys(df.limit(0), "key", "area")) == []


def test_mode_per_key_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [(1, "b", None, 3), (1, "a", None, 1), (1, None, None, 9)]
    df = create_small_dataframe(
        spark, rows, "id int, name string, note string, weight int"
    )
    assert collect_sorted_rows(mode_per_key(df, ["id"], ["name", "note"])) == [
        (1, "a", None)
    ]
    assert collect_sorted_rows(mode_per_key(df, ["id"], ["name"], F.col("weight"))) == [
        (1, "b")
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = (
        spark.range(0, -3000, -3, numPartitions=7)
        .toDF("position")
        .withColumn("number", F.lit("old"))
    )
    with overridden(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(df, "number", ["position"], start=10)
        assert collect_sorted_rows(numbered_df) == [
            (10 + n, 3 * n - 2997) for n in range(1000)
        ]
        filtered_df = df.filter("position > -100 OR position < -2900")
        assert [
            number
            for number, _ in collect_sorted_rows(number_rows(filtered_df, "number"))
        ] == list(range(1, filtered_df.count() + 1))


def test_union_widens_numeric_types_and_casts_other_conflicts_to_string(spark):
    first_df = create_small_dataframe(
        spark, [(12, 1, "x")], "door bigint, size int, only_first string"
    )
    second_df = create_small_dataframe(
        spark, [(1.5, "S/N")], "size double, door string"
    )
    assert collect_sorted_rows(union_by_name([first_df, second_df])) == [
        ("12", 1.0, "x"),
        ("S/N", 1.5, None),
    ]
    with pytest.raises(SchemaError):
        union_by_name([])


def test_consolidate_ignores_lineage_input_order_and_duplicates(spark):
    first_df = create_small_dataframe(
        spark,
        [(1, "a", math.nan), (2, "", 1.0)],
        "row_no int, name string, size double",
    )
    second_df = create_small_dataframe(
        spark, [(3, "a", None), (4, None, 1.0)], "row_no int, name string, size double"
    )
    expected = [(None, 1.0), ("", 1.0), ("a", None)]
    assert (
        collect_sorted_rows(consolidate([first_df, second_df], ["row_no"])) == expected
    )
    assert (
        collect_sorted_rows(consolidate([second_df, first_df, second_df], ["row_no"]))
        == expected
    )


def test_align_snapshots_distinguishes_missing_rows_from_null_values(spark):
    old_df = create_small_dataframe(
        spark,
        [(1, 2, "later"), (1, 1, None), (2, 3, "gone")],
        "id int, n int, name string",
    )
    new_df = create_small_dataframe(
        spark, [(1, 9, "new")], "id int, n int, name string"
    )
    aligned_df = align_snapshots(old_df, new_df, ["id"], ["name"], ["n"])
    assert collect_sorted_rows(aligned_df) == [
        (1, {"name": None}, {"name": "new"}),
        (2, {"name": "gone"}, None),
    ]


def test_version_is_closed_when_record_changes_or_is_missing(spark):
    rows = [(7, 1, None), (7, 2, None), (7, 3, "open"), (7, 5, "open")]
    snapshots_df = create_small_dataframe(
        spark, rows, "id int, month int, status string"
    )
    calendar_df = create_small_dataframe(
        spark, [(month,) for month in range(1, 6)], "month int"
    )
    history_df = build_version_history(snapshots_df, "id", "month", calendar_df)
    assert collect_sorted_rows(history_df) == [
        (7, 1, 1, 3, None),
        (7, 2, 3, 4, "open"),
        (7, 3, 5, None, "open"),
    ]
