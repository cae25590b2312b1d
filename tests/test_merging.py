"""Test batch and incremental merging of raw files. The malformed lines are synthetic test data."""

import csv
import json
from collections import defaultdict

import pytest

from kerbstone.errors import (
    ConfigurationError,
    MissingInputError,
    UnparseableValuesError,
)
from kerbstone.plans.intake.merging import merge_family_files, merge_landing_families
from kerbstone.sources.delimited import MISSING_TOKENS
from kerbstone.sources.families import BOOKS, LICENCES
from kerbstone.streaming.files import SnapshotIngestJob
from tests.support import (
    records,
    collect_sorted_rows,
    list_scratch_folders,
    write_files,
)

ENCODINGS = {
    "Terrazas": "latin-1",
    "Locales": "latin-1",
    "Licencias_Locales": "utf-8",
    "books": "utf-8",
}

FILE_BATCHES = [
    {
        "Licencias_Locales_1.csv": [
            b"id_local;rotulo",
            b"1;Bar",
            b"uno;Bar",
            b"1;Bar;too many",
        ],
        "books_1.json": [b'{"title": "A", "n": [1, {"a": 1, "b": 2}]}', b"{}"],
    },
    {
        "Licencias_Locales_2.csv": [
            b"Lote;rotulo;id_local;reason;",
            b";Bar;1",
            b"7;Bar;1",
            b"8;Bar;1;why;x",
        ],
        "books_2.json": [
            b'{"n":[1,{"b":2,"a":1}],"title":"\\u0041","isbn":null}',
            b'{"Title": "A"}',
            b'{"n": "1"}',
        ],
    },
]


def normalize_json(text: str) -> str:
    """Return canonical JSON with sorted keys and integers parsed as floats, so 1 and 1.0 compare equal."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def parse_expected_records(source: str):
    headers = {}
    for line in sorted(
        records(source, "landing_lines"),
        key=lambda line: (line["file_name"], line["line_no"]),
    ):
        file_name = line["file_name"]
        line_no = line["line_no"]
        for family in filter(file_name.startswith, ENCODINGS):
            try:
                text = line["raw_line"].decode(ENCODINGS[family])
                parsed = (
                    json.loads(text)
                    if family == "books"
                    else next(csv.reader([text], delimiter=";", strict=True))
                )
            except (ValueError, csv.Error):
                continue
            if family == "books":
                if isinstance(parsed, dict):
                    yield family, file_name, line_no, {
                        key: value for key, value in parsed.items() if value is not None
                    }
            elif line_no == 1:
                headers[file_name] = [
                    field.lower().removeprefix("﻿") for field in parsed
                ]
            elif text and len(parsed) <= len(headers.get(file_name, ())):
                fields = zip(headers[file_name], parsed, strict=False)
                yield family, file_name, line_no, {
                    key: value for key, value in fields if value not in MISSING_TOKENS
                }


def test_merged_families_match_stdlib_parsers(spark, odd, target):
    locations_by_record = defaultdict(list)
    for family, file_name, line_no, record in parse_expected_records(odd):
        locations_by_record[family, normalize_json(json.dumps(record))].append(
            (file_name, line_no)
        )
    merged_rows = merge_landing_families(spark, odd, target.path).collect()
    assert all(
        row.column_names == sorted(json.loads(row.record_json)) for row in merged_rows
    )
    actual = [(*row[:4], normalize_json(row.record_json)) for row in merged_rows]
    assert sorted(actual) == sorted(
        (family, *locations[0], len(locations), text)
        for (family, text), locations in locations_by_record.items()
    )

    lines = [
        line
        for line in records(odd, "landing_lines")
        if line["file_name"].startswith("Locales")
    ]
    n_data_lines = sum(line["line_no"] > 1 and bool(line["raw_line"]) for line in lines)
    source_stats = target.table("premises_delivered_sources").read().collect()
    assert sum(row.n_lines + row.n_rejected for row in source_stats) == n_data_lines
    assert (
        sum(row.n_rejected for row in source_stats)
        == target.quarantine("premises_delivered").read().count()
    )
    assert ("Locales_only_header.csv", 0, 0) in source_stats


@pytest.mark.parametrize(
    ("family", "n_rows"), [(LICENCES, 4), (BOOKS, 4)], ids=["delimited", "json"]
)
def test_incremental_ingestion_matches_batch_merge_with_schema_evolution(
    spark, tmp_path, target, family, n_rows
):
    ingest_job = SnapshotIngestJob(target, str(tmp_path / "in"), family)
    scratch_before = list_scratch_folders(spark)
    for batch in FILE_BATCHES:
        source = write_files(tmp_path / "in", batch)
        ingest_job.catch_up(ingest_job.arrivals())
    merged_df = merge_family_files(spark, source, prefix=family.prefix)
    assert (
        collect_sorted_rows(ingest_job.read()) == collect_sorted_rows(merged_df)
        and merged_df.count() == n_rows
    )
    assert list_scratch_folders(spark) == scratch_before


def test_missing_families_and_malformed_lines_are_not_silently_ignored(
    spark, tmp_path, target
):
    source = write_files(tmp_path / "in", FILE_BATCHES[0])
    unrelated_source = write_files(tmp_path / "wrong", {"readme.txt": [b"x"]})
    with pytest.raises(
        UnparseableValuesError, match="Line 4 of Licencias_Locales_1.csv"
    ):
        merge_family_files(spark, source, target.path, strict=True)
    with pytest.raises(MissingInputError):
        merge_landing_families(spark, unrelated_source, target.path, strict=True)
    with pytest.raises(MissingInputError):
        merge_family_files(spark, unrelated_source, target.path)
    with pytest.raises(ConfigurationError):
        merge_family_files(spark, source, prefix="licencias")
    assert not (tmp_path / "target").exists()

    merge_family_files(spark, source, target.path)
    assert merge_landing_families(spark, unrelated_source, target.path).count() == 0
    assert target.table("licences_delivered").read().count() == 2
    assert target.read_log().filter("n_sources = 0").count() == 4
