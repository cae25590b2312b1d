from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbstone.errors import SchemaError, StorageError
from kerbstone.session import create_small_dataframe
from kerbstone.storage.keyed_table import DistinctTable, KeyedTable
from kerbstone.storage.scratch import ScratchSpace
from tests.support import assert_same_rows, read_csv_records, collect_sorted_rows


def test_staged_rows_are_invisible_until_committed(spark, target):
    table = target.table("numbers")
    staged_part = table.stage(spark.range(3))
    with pytest.raises(StorageError, match="Nothing has been committed"):
        table.read()
    assert table.commit(staged_part) == 3
    table.append(spark.range(3, 4))
    table.append(spark.range(0))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert (table.version().number, table.version().n_rows, len(table.folders())) == (
        3,
        4,
        2,
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    table = target.table("numbers")
    old_df = table.store(spark.range(2))
    old_folders = table.folders()
    new_df = table.store(old_df.withColumn("id", F.col("id") + 10))
    assert table.unused_folders() == old_folders
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_failed_write_leaves_table_unchanged(spark, target):
    table = target.table("numbers")
    table.append(spark.range(1))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99, "last row").isNull()
    )
    with pytest.raises(Exception, match="last row"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_commit_is_rejected_after_concurrent_write(spark, target):
    table = target.table("numbers")
    stale_part = table.stage(spark.range(5))
    table.append(spark.range(1))
    with pytest.raises(StorageError, match="another writer"):
        table.commit(stale_part)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_table_is_compacted_when_appends_exceed_max_parts(spark, target, monkeypatch):
    monkeypatch.setattr("kerbstone.storage.table.MAX_PARTS", 2)
    table, part_counts = target.table("numbers"), []
    for number in range(3):
        table.append(spark.range(number, number + 1))
        table.compact()
        part_counts.append(len(table.folders()))
    assert part_counts == [1, 2, 1] and collect_sorted_rows(table.read()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_compaction_does_not_rewrite_large_part(spark, target, monkeypatch):
    monkeypatch.setattr("kerbstone.storage.table.MAX_PARTS", 2)
    keyed_table = KeyedTable(target.table("numbers"), ["id"], ["id"])
    keyed_table.upsert(spark.range(100))
    (large_part_folder,) = keyed_table.table.folders()
    for _ in range(4):
        keyed_table.upsert(spark.range(99, 101))
    assert large_part_folder in keyed_table.table.folders() and sorted(
        keyed_table.table.version().parts.values()
    ) == [2, 100]
    assert keyed_table.read().count() == 101 and keyed_table.table.version().number == 8


def test_distinct_table_compares_only_stored_rows_with_matching_hash(spark, target):
    distinct_table = DistinctTable(target.table("rows"))
    distinct_table.add(
        create_small_dataframe(spark, [("x", None), ("y", None)], "a string, b string")
    )
    same_hash_rows = [(None, "x", None), (None, None, "x"), ("x", None, None)]
    distinct_table.add(
        create_small_dataframe(spark, same_hash_rows, "c string, a string, b string")
    )
    assert collect_sorted_rows(distinct_table.read()) == [
        (None, None, "x"),
        (None, "x", None),
        ("x", None, None),
        ("y", None, None),
    ]
    # A row with a corrupted hash no longer matches its duplicate, which shows that stored rows are not rehashed.
    distinct_table.table.replace(
        distinct_table.table.read().withColumn("row_hash", F.lit(0).cast("bigint"))
    )
    distinct_table.add(create_small_dataframe(spark, [("y",)], "a string"))
    assert distinct_table.read().filter("a = 'y'").count() == 2


@pytest.mark.parametrize(("n_offered", "searches_files"), [(2, True), (100, False)])
def test_files_with_duplicates_are_looked_up_only_for_small_batches(
    spark, target, monkeypatch, n_offered, searches_files
):
    distinct_table = DistinctTable(target.table("rows"))
    staged_dfs = []
    distinct_table.replace(spark.range(100))
    original_stage = distinct_table.table.stage
    monkeypatch.setattr(
        distinct_table.table,
        "stage",
        lambda df: staged_dfs.append(df) or original_stage(df),
    )
    distinct_table.add(spark.range(99, 99 + n_offered))
    assert (
        "file_name" in staged_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    ) == searches_files
    assert collect_sorted_rows(distinct_table.read()) == [
        (number,) for number in range(99 + n_offered)
    ]


@pytest.mark.parametrize("n_others", [0, 100])
def test_distinct_table_handles_nulls_duplicates_and_empty_input_regardless_of_size(
    spark, target, n_others
):
    distinct_table = DistinctTable(target.table("rows"))
    schema = "a string, b string"
    stored_rows = [
        (None, None),
        ("x", None),
        *(("other", str(number)) for number in range(n_others)),
    ]
    incoming_rows = [
        (None, None),
        ("x", None),
        (None, "x"),
        (None, "x"),
        ("", None),
        ("X", None),
    ]
    for batch in ([], stored_rows, incoming_rows, [], incoming_rows):
        distinct_table.add(create_small_dataframe(spark, batch, schema))
    assert_same_rows(
        collect_sorted_rows(distinct_table.read()), {*stored_rows, *incoming_rows}
    )


def test_append_rejects_schema_mismatch(spark, target):
    table = target.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(SchemaError):
        table.append(spark.range(1).withColumn("extra", F.lit(1)))
    with pytest.raises(SchemaError):
        table.commit(
            table.stage(spark.range(1).withColumn("id", F.lit("text"))), widen=True
        )


def test_csv_export_round_trips_and_is_readable_outside_spark(spark, target):
    texts = [
        None,
        "",
        " a ",
        "NA",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\x00",
        "﻿#",
        "ñ😀" * 50_000,
    ]
    rows = [
        (n, text, date(1, 1, 1), datetime(2022, 4, 2, 0, 30, 0, 123456), 1e-7)
        for n, text in enumerate(texts)
    ]
    export = target.export("notes")
    schema = "n int, note string, day date, at timestamp_ntz, x double"
    assert (
        collect_sorted_rows(export.store(create_small_dataframe(spark, rows, schema)))
        == rows
    )

    csv_records = {
        int(record["n"]): (record["note"], record["day"])
        for record in read_csv_records(export.path)
    }
    assert csv_records == {
        n: (text or "", "0001-01-01") for n, text in enumerate(texts)
    }


def test_upsert_keeps_first_row_per_key_and_auto_compacts(spark, target):
    keyed_table = KeyedTable(target.table("winners"), ["key"], ["rank"])
    batches = [
        [("a", 5), (None, 2), ("b", 7)],
        [("a", 6)],
        [("a", 1), (None, 9)],
        [("c", 3)],
        [("a", 1), (None, 9)],
    ]
    for batch in batches:
        keyed_table.upsert(create_small_dataframe(spark, batch, "key string, rank int"))
    assert collect_sorted_rows(keyed_table.read()) == [
        (None, 2),
        ("a", 1),
        ("b", 7),
        ("c", 3),
    ]
    assert list(keyed_table.table.version().parts.values()) == [4, 2]


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        (file_uri,) = scratch.keep(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
