"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.plain_sql import get_job_sql
from kerbstone.session import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows, read_sample_table

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "key",
    "row",
    "digest",
    "rank",
    "size",
    "words",
    "spans",
    "page",
    "count",
    "node",
    "kept",
    "_slot",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id`, `text` and `extra_schema`, plus columns with clashing names."""
    df = create_small_dataframe(
        spark,
        list(rows),
        "doc_id bigint, text string" + (extra_schema and f", {extra_schema}"),
    )
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMN_NAMES)
    ).coalesce(3)


def generate_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def write_odd_corpus(folder: Path) -> str:
    """Write the smallest sample corpus with added edge cases: nulls, empty and long texts, and duplicates."""
    docs, pages, benchmark = (
        read_sample_table(name) for name in ("documents", "pages", "benchmark")
    )
    text = docs["text"][1].as_py()
    html = pages["html"][1].as_py()
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\xa0",
        "😀 \x00 ñ",
        "12 + 3",
        text,
        text.replace(" ", " \r\n"),
        generate_text(0, 30_000),
    ]
    texts += [f" Menu\r\n\n{generate_text(seed, 20)}\nMenu" for seed in range(1, 7)]
    payloads = [
        None,
        "",
        html,
        html,
        "ñ" * 50,
        "ñ" * 50,
        "x" * 99,
        "x" * 99,
        "\r\nWARC/1.1\x00",
        generate_text(1, 50_000),
    ]
    edge_case_docs = [
        {"doc_id": 1000 - index, "text": value} for index, value in enumerate(texts)
    ]
    edge_case_pages = [
        {"page_id": 1000 - index, "html": value} for index, value in enumerate(payloads)
    ]
    edge_case_items = [{"item_id": None, "text": None}, {"item_id": 0, "text": "the"}]
    tables = {
        "documents": (docs, edge_case_docs),
        "pages": (pages, edge_case_pages),
        "benchmark": (benchmark, edge_case_items),
    }
    for name, (table, extra_rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(table.to_pylist() + extra_rows, table.schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_empty_corpus(folder: Path) -> str:
    for name in ("documents", "pages", "benchmark"):
        pq.write_table(read_sample_table(name).slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


def assert_query_matches_sql(spark: SparkSession, query, source: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        expected = connection.sql(get_job_sql(query))
        assert_same_rows(
            collect_sorted_rows(query(spark, source).select(*expected.columns)),
            expected.fetchall(),
        )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
