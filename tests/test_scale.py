"""Test the query plan properties that let jobs scale to very large or heavily skewed inputs."""

import re
import zlib
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators import aggregates, joins, lots, tiling
from kerbstone.operators.aggregates import top_per_group
from kerbstone.operators.duplicates import keep_first, multiset_difference
from kerbstone.operators.similarity import find_candidate_pairs, find_similar_text_pairs
from kerbstone.operators.spatial import find_blocks_within_radius
from kerbstone.operators.tiling import plan_salt_grids, tiled_join
from kerbstone.plans.cleaning.integration import integrate_licences_terraces
from kerbstone.plans.cleaning.release import DATASETS, publish, read_published_counts
from kerbstone.plans.loading.dimensions import load_dim_premises
from kerbstone.plans.loading.inputs import read_batch
from kerbstone.plans.loading.star import load_star_schema
from kerbstone.plans.masterdata.addresses import standardise_addresses
from kerbstone.plans.masterdata.premises import (
    fill_coordinates_from_street,
    premises_golden_record,
)
from kerbstone.plans.quality.profiles import column_profile
from kerbstone.plans.quality.reconciliation import (
    join_coverage,
    shared_column_conflicts,
)
from kerbstone.plans.reports.areas import area_extremes
from kerbstone.plans.reports.licensing import (
    latest_licence_per_terrace,
    warehouse_licence_rollup,
)
from kerbstone.plans.reports.proximity import nearby_terrace_seating
from kerbstone.plans.snapshots.changes import premises_snapshot_diff
from kerbstone.session import create_small_dataframe
from kerbstone.sources.families import LICENCES
from kerbstone.sources.landing import open_landing
from kerbstone.storage.formats import PARQUET
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.warehouse.model import DATE, LICENCE, PREMISES
from kerbstone.warehouse.store import Warehouse
from tests.support import (
    NO_COALESCE_CONF,
    overridden,
    collect_sorted_rows,
    write_source,
)

# Simulate large inputs: disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark, n_rows: int, value_column: str = "id") -> DataFrame:
    """Return a DataFrame in which a third of the rows have a null key."""
    df = spark.range(n_rows, numPartitions=8)
    return df.select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"),
        F.xxhash64("id").alias(value_column),
    )


@pytest.mark.parametrize("join", [joins.attach, joins.matching, joins.unmatched])
def test_aqe_splits_hot_key_when_other_side_is_aggregated(spark, join):
    df = make_skewed_df(spark, 60_000)
    with overridden(spark, LARGE_SCALE_CONF):
        joined_df = join(df, df.groupBy("key").count(), ["key"])
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


def test_tiled_join_distributes_hot_key_without_losing_rows(spark):
    left_df = make_skewed_df(spark, 300, "a")
    right_df = make_skewed_df(spark, 900, "b").withColumn(
        "key", F.col("key").cast("int")
    )
    salt_grids = plan_salt_grids(left_df, right_df, ["key"], pairs_per_tile=500)
    ((_, n_left_salts, n_right_salts),) = salt_grids.rows.collect()
    assert 1 < n_left_salts < n_right_salts
    with overridden(spark, LARGE_SCALE_CONF):
        joined_df = tiled_join(left_df, right_df, ["key"], salt_grids)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            joins.null_safe_join(left_df, right_df, ["key"])
        )
        assert get_max_partition_fraction(joined_df) < 0.2


def test_aqe_splits_one_sided_hot_key_alongside_salted_key(spark):
    hot_key_df = spark.range(300).select(F.lit(-1).alias("key"), "id")
    left_df = make_skewed_df(spark, 60_000, "a").union(hot_key_df)
    right_df = make_skewed_df(spark, 300, "b").dropna().union(hot_key_df)
    salt_grids = plan_salt_grids(left_df, right_df, ["key"], pairs_per_tile=2000)
    with overridden(spark, LARGE_SCALE_CONF):
        joined_df = tiled_join(left_df, right_df, ["key"], salt_grids)
        assert (salt_grids.n_rows, len(joined_df.toArrow())) == (
            1,
            90_200,
        ) and "skew=true" in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.2


def test_hot_key_with_few_matches_is_distributed_without_aqe(spark):
    left_df = spark.range(4).select(
        F.when(F.col("id") < 2, F.col("id")).alias("key"), F.col("id").alias("a")
    )
    right_df = spark.range(400_000).select(
        F.when(F.col("id").between(1, 9), F.col("id")).alias("key"), "id"
    )
    salt_grids = plan_salt_grids(left_df, right_df, ["key"])
    with overridden(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = tiled_join(left_df, right_df, ["key"], salt_grids)
        assert (
            joined_df.count() == 2 * 399_991 + 1
            and get_max_partition_fraction(joined_df) < 0.4
        )
        assert get_physical_plan(joined_df).count("Range (0, 400000") == 1
        matched_df = tiling.tiled_semi_join(right_df, left_df, ["key"], salt_grids)
        assert (
            matched_df.count() == 399_992
            and get_max_partition_fraction(matched_df) < 0.4
        )


def test_all_hot_keys_are_salted_when_grids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    left_df, right_df = (
        spark.range(4500).selectExpr("id % 1500 AS key", f"id AS {name}")
        for name in "ab"
    )
    salt_grids = plan_salt_grids(left_df, right_df, ["key"], pairs_per_tile=3)
    with overridden(spark, LARGE_SCALE_CONF):
        assert salt_grids.n_rows == 1500
        assert collect_sorted_rows(
            tiled_join(left_df, right_df, ["key"], salt_grids)
        ) == collect_sorted_rows(left_df.join(right_df, "key"))


@pytest.mark.parametrize(
    "shape", ["{shared}{own}", "{own}{shared}", "{own}{shared}{own}"]
)
def test_candidate_pairs_stay_bounded_for_names_with_long_common_substring(
    spark, shape
):
    common_text = " ".join(f"word{number}" for number in range(13))
    names = [
        shape.format(shared=common_text, own=f"{zlib.crc32(b'%d' % number):08x}")
        for number in range(200)
    ]
    schema = "_group bigint, _n_texts bigint, _id bigint, _text string"
    texts_df = create_small_dataframe(
        spark,
        [(0, len(names), *indexed_name) for indexed_name in enumerate(names)],
        schema,
    )
    with ScratchSpace(spark) as scratch:
        assert find_candidate_pairs(texts_df, 2, scratch).count() < len(names)


def test_refresh_finds_new_dimension_members_in_one_shuffle(
    spark, sample, target, monkeypatch
):
    batch = read_batch(spark, sample, scratch=ScratchSpace(spark))
    warehouse = Warehouse(target)
    warehouse.extend(LICENCE, batch.members(LICENCE).limit(5))
    plans, original_write = [], PARQUET.write

    def write_and_capture_plan(df: DataFrame, path: str) -> int:
        if "ref_licencia" in df.columns:
            plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(PARQUET, "write", write_and_capture_plan)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.refresh(batch)
    assert "".join(plans).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(
        warehouse.members(LICENCE).select(*LICENCE.attributes)
    ) == collect_sorted_rows(batch.members(LICENCE))


def test_multiset_difference_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(10_000).select(F.lit("same").alias("name"))
    with overridden(spark, LARGE_SCALE_CONF | NO_COALESCE_CONF):
        assert (
            get_max_partition_fraction(
                multiset_difference(
                    duplicates_df, duplicates_df.limit(1), copies_per_task=100
                )
            )
            < 0.2
        )


@pytest.mark.parametrize("job", [standardise_addresses, premises_golden_record])
def test_counting_values_in_bounded_partitions_preserves_results(
    spark, tmp_path, monkeypatch, job
):
    premises_ids = [*[7] * 600, *[None] * 50, *range(350)]
    rows = [
        {"id_local": id_local, "desc_barrio_local": f"b{index % 7}"}
        for index, id_local in enumerate(premises_ids)
    ]
    source = write_source(tmp_path, licences=rows)
    expected = collect_sorted_rows(job(spark, source))
    premises_counts = []

    def tally_and_capture_counts(df: DataFrame, *args) -> DataFrame:
        partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
            F.count_distinct("id_local")
        )
        premises_counts.extend(
            n_premises for _, n_premises in partition_counts_df.collect()
        )
        return aggregates.tally(df, *args)

    monkeypatch.setattr(f"{job.__module__}.tally", tally_and_capture_counts)
    monkeypatch.setattr(lots, "ROWS_PER_LOT", 100)
    monkeypatch.setattr(tiling, "ROWS_PER_SLICE", 100)
    assert collect_sorted_rows(job(spark, source)) == expected
    assert max(premises_counts) <= 100


def test_export_without_embedded_newlines_is_splittable(spark, target):
    # Synthetic data: control characters, punctuation and unusual whitespace, alone, around text and inside it.
    chars = [
        chr(code)
        for code in (*range(1, 128), 0x85, 0xA0, 0x2028)
        if chr(code) not in "\n\r"
    ]
    texts = [
        None,
        "",
        "a\ufeff",
        *(
            template.format(char)
            for char in chars
            for template in ("{0}", "{0}ñ{0}", 'a{0},"b')
        ),
    ]
    rows = [("first", "last"), *((text, text) for text in texts)]
    df = create_small_dataframe(spark, rows, "first string, last string").coalesce(1)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        stored_df = target.export("texts").store(df)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
        assert get_max_partition_fraction(stored_df) < 0.2


# The malformed note values are synthetic test data.
@pytest.mark.parametrize(
    ("values", "schema"),
    [
        *(
            ([("whole", 1), (note, 2)], "note string, id int")
            for note in ("a,3\nb", "a,3\rb", "a\0", "\ufeffa")
        ),
        ([("whole", 1), ("whole", 2)], "`two\nlines` string, id int"),
        ([("whole",), ("  ",)], "note string"),
    ],
)
def test_export_is_not_split_when_line_based_reads_would_corrupt_data(
    spark, target, values, schema
):
    df = create_small_dataframe(spark, values, schema).coalesce(1)
    export = target.export("notes")
    export.replace(spark.range(1).withColumn("note", F.lit("earlier")))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4"}):
        stored_df = export.store(df)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
        assert get_max_partition_fraction(stored_df) == 1


def test_release_with_long_strings_is_counted_in_bounded_splits(spark, target):
    books_df = spark.range(1000, numPartitions=1).withColumns(
        {"title": F.lit(""), "text": F.repeat(F.lit("x"), 70_000)}
    )
    publish([books_df, *[spark.range(1, numPartitions=1)] * 4], target)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        counts_df = read_published_counts(target)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    scan_stages = [
        tracker.getStageInfo(job.stageIds[0]) for job in jobs if len(job.stageIds) == 1
    ]
    assert (DATASETS[0], 1000, 1000) in collect_sorted_rows(counts_df)
    assert max(stage.numTasks for stage in scan_stages) == 3


def test_rollup_shuffles_licence_references_once_for_all_grains(spark, sample):
    plan = get_physical_plan(warehouse_licence_rollup(spark, sample))
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*ref_licencia.*), \d+\)", plan
    )
    assert (
        re.fullmatch(r"ref_licencia#\d+", shuffle_keys)
        and "partial_collect_set" in plan
    )


def test_rollup_shuffles_only_shared_terrace_ids_per_grain(spark, sample):
    plan = get_physical_plan(warehouse_licence_rollup(spark, sample))
    shuffle_keys = " ".join(
        re.findall(r"Exchange hashpartitioning\((.*spark_grouping_id.*), \d+\)", plan)
    )
    assert "shared_id" in shuffle_keys and "id_terraza" not in shuffle_keys


@pytest.mark.parametrize("n_rows", [0, 40, 3000])
def test_rollup_distinct_matches_builtin_count_distinct(spark, n_rows):
    def make_hashed_column(n_values: int, seed: int):
        return F.nullifzero(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n_values)))

    # Generate nulls, a few frequent values, many rare values and one all-null group.
    value = (
        F.when(F.col("id") % 3 == 0, make_hashed_column(3, 0))
        .otherwise(make_hashed_column(900, 4))
        .cast("string")
    )
    columns = {
        "a": make_hashed_column(4, 1).cast("string"),
        "b": make_hashed_column(3, 2),
        "c": make_hashed_column(5, 3),
        "value": value,
    }
    df = spark.range(n_rows, numPartitions=4).withColumns(columns)
    levels = ("a", "b", "c")
    df = df.withColumn("value", F.when(~F.col("a").eqNullSafe("3"), F.col("value")))
    expected_df = df.rollup(*levels).agg(
        3 - F.bit_count(F.grouping_id()), F.count_distinct("value")
    )
    with overridden(spark, NO_COALESCE_CONF):
        assert collect_sorted_rows(
            aggregates.rollup_distinct(df.union(df), levels, "value", "n")
        ) == collect_sorted_rows(expected_df)


def test_ranking_applies_window_group_limit_before_shuffle(spark):
    df = make_skewed_df(spark, 100)
    for ranked_df in keep_first(df, ["key"], ["id"]), top_per_group(
        df, ["key"], [F.col("id")], 3, "place"
    ):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(ranked_df)
        )


@pytest.mark.parametrize(
    "job",
    [
        column_profile,
        fill_coordinates_from_street,
        join_coverage,
        latest_licence_per_terrace,
        nearby_terrace_seating,
        premises_golden_record,
        premises_snapshot_diff,
        shared_column_conflicts,
        warehouse_licence_rollup,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, sample, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_physical_plan(job(spark, sample)),
    )


def test_exploded_rows_are_not_broadcast(spark):
    texts_df = spark.range(40).select(
        F.lit(1).alias("id"), F.col("id").cast("string").alias("name")
    )
    assert re.search(
        r"SortMergeJoin \[coalesce\(_signature",
        get_physical_plan(find_similar_text_pairs(texts_df, ["id"], "name", 2)),
    )
    points_df = spark.range(5).select(
        F.col("id").cast("double").alias("x"), F.lit(1.0).alias("y")
    )
    assert "Broadcast" not in get_physical_plan(
        find_blocks_within_radius(points_df, points_df, 1.0, {})
    )


def test_task_retries_preserve_row_counts_and_surrogate_keys(spark, target):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("simulated loss of an executor")

    dates_df = spark.range(900, numPartitions=3).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("fecha")
    )
    warehouse = Warehouse(target)
    assert (
        warehouse.extend(
            DATE, dates_df.mapInArrow(fail_on_first_attempt, dates_df.schema)
        )
        == 900
    )
    assert collect_sorted_rows(warehouse.members(DATE).select(DATE.key)) == [
        (key,) for key in range(1, 901)
    ]
    assert (
        target.table("dates").append(
            dates_df.mapInArrow(fail_on_first_attempt, dates_df.schema)
        )
        == 900
    )
    assert collect_sorted_rows(target.table("dates").read()) == collect_sorted_rows(
        dates_df
    )


def test_scans_prune_unused_columns(spark, sample):
    def get_scanned_columns(df: DataFrame) -> set[str]:
        return set(
            re.findall(
                r"(\w+)#",
                " ".join(
                    re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
                ),
            )
        )

    assert get_scanned_columns(area_extremes(spark, sample)) == {
        "desc_barrio_local",
        "superficie_es",
    }
    required_columns = {
        "row_no",
        "id_local",
        "ref_licencia",
        "rotulo",
        "fecha_dec_lic",
        "superficie_es",
    }
    assert (
        get_scanned_columns(read_batch(spark, sample).members(DATE)) == required_columns
    )


def test_lines_are_split_once_and_shuffled_only_when_headers_exceed_broadcast_limit(
    spark, sample, monkeypatch
):
    lines = open_landing(spark, sample).lines(LICENCES.prefix)
    with overridden(spark, LARGE_SCALE_CONF):
        broadcast_join_df = LICENCES.parse(lines).accepted
        assert (
            "Exchange hash" not in get_physical_plan(broadcast_join_df)
            and get_physical_plan(broadcast_join_df).count("regexp_extract_all") == 1
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        shuffle_join_df = LICENCES.parse(lines).accepted
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
            broadcast_join_df
        )
