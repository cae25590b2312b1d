"""Helpers for comparing results and for building small inputs."""

import csv
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kerbstone.plain_sql import get_job_sql
from kerbstone.storage.scratch import get_scratch_root

TABLES = (
    "terraces",
    "premises",
    "licences",
    "books",
    "terrace_snapshots",
    "premises_next",
    "licences_next",
    "landing_lines",
)

# Disable AQE partition coalescing so small inputs run across several tasks, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_sample_folder(scale)}/{name}.parquet")


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet with row numbers. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        rows = [
            {"row_no": row_no, **row}
            for row_no, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, read_sample_table(name).schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Iterable[bytes]]) -> str:
    """Write raw input files to a folder from a mapping of file names to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(b"".join(line + b"\n" for line in lines))
    return str(folder)


def records(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def list_scratch_folders(spark: SparkSession) -> set[Path]:
    return set(Path(get_scratch_root(spark)).glob("scratch/*"))


def read_csv_records(folder: str) -> list[dict]:
    """Read all CSV files under a folder with the standard library parser, in sorted path order."""
    csv.field_size_limit(1_000_000)
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically with nulls first."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Callable, source: str) -> int:
    """Assert that a job's result matches its SQL. An extra leading column must be a surrogate key numbered 1..n."""
    expected, actual = run_sql(get_job_sql(job), source), result.toArrow()
    if actual.column_names[0] not in expected.column_names:
        assert sorted(actual[0].to_pylist()) == list(range(1, len(actual) + 1))
        actual = actual.remove_column(0)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows, expected_rows = (
        table.select(actual.column_names).to_pylist() for table in (actual, expected)
    )
    assert_same_rows(
        (tuple(row.values()) for row in actual_rows),
        (tuple(row.values()) for row in expected_rows),
    )
    return len(actual)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.12g}"))
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
