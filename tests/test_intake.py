"""Test ingestion of landing files. The malformed lines are synthetic test data."""

import gzip
from pathlib import Path

import pytest

from kerbstone.errors import MissingInputError, UnparseableValuesError
from kerbstone.plans.intake import loader, scans
from kerbstone.plans.intake.discovery import (
    infer_json_field_types,
    count_rejected_lines_by_reason,
    detect_header_drift,
    source_files_by_family,
)
from kerbstone.plans.intake.ingest import (
    ingest_books_jsonl,
    ingest_licences_csv,
    ingest_premises_csv,
)
from kerbstone.plans.intake.merging import merge_family_files
from kerbstone.sources.delimited import DelimitedFormat
from kerbstone.sources.landing import LandedFiles
from kerbstone.storage.table import Table
from tests.odd_tables import EDGE_CASE_FILES
from tests.support import (
    overridden,
    collect_sorted_rows,
    list_scratch_folders,
    write_files,
)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [
        b"l\xednea %d" % line_no if line_no % 7 else b"" for line_no in range(1, 501)
    ]
    (tmp_path / "big file+1%.csv").write_bytes(b"\r\n".join(lines))
    (tmp_path / "other.csv").write_bytes(b"only\n")
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_sorted_rows(LandedFiles(spark, str(tmp_path)).lines())
    assert actual == [
        ("big file+1%.csv", *line) for line in enumerate(lines, start=1)
    ] + [("other.csv", 1, b"only")]


def test_only_selected_files_are_opened(spark, tmp_path):
    # a2.gz is not valid gzip, so opening it would fail the scan.
    files = LandedFiles(
        spark,
        write_files(
            tmp_path, {"a1": [b"x", b"y"], "a2.gz": [b"not gzip"], "A3": [b"w"]}
        ),
    )
    assert collect_sorted_rows(files.file_names("a")) == [("a1",), ("a2.gz",)]
    assert collect_sorted_rows(files.lines("a", only=["a1"])) == [
        ("a1", 1, b"x"),
        ("a1", 2, b"y"),
    ]


def test_headers_and_sizes_are_read_without_copying_files(spark, tmp_path):
    source = write_files(
        tmp_path,
        {"Locales_1.csv": [b"b;a", *[b"0;0"] * 500], "Locales_2.csv": [b"A;b;c", b""]},
    )
    scratch_before = list_scratch_folders(spark)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        drift = collect_sorted_rows(detect_header_drift(spark, source))
        sizes = collect_sorted_rows(source_files_by_family(spark, source))
    assert [row[2:] for row in drift] == [(2, [], [], False), (3, ["c"], [], True)]
    assert [row[3:] for row in sizes] == [(501, 0, 1503), (2, 1, 5)]
    assert list_scratch_folders(spark) == scratch_before


def test_rejected_lines_are_quarantined_with_raw_bytes_and_reason(
    spark, tmp_path, target
):
    lines = [
        b"rotulo;ID_LOCAL",
        b'"a;""b""";1',
        b"Caf\xe9;2",
        b"x;3;",
        b"x;tres",
        b"",
        b" N/A",
    ]
    accepted_df = ingest_licences_csv(
        spark,
        write_files(tmp_path / "in", {"Licencias_Locales.csv": lines}),
        target.path,
    )
    actual_df = accepted_df.select("line_no", "id_local", "rotulo", "ref_licencia")
    assert collect_sorted_rows(actual_df) == [
        (2, 1, 'a;"b"', None),
        (7, None, " N/A", None),
    ]
    assert collect_sorted_rows(
        target.quarantine("licences_lines").read().drop("file_name")
    ) == [
        (3, b"Caf\xe9;2", "not valid UTF-8"),
        (4, b"x;3;", "more fields than the header"),
        (5, b"x;tres", "unreadable id_local"),
    ]


def test_rejected_lines_are_counted_per_file_and_reason(spark, tmp_path):
    assert collect_sorted_rows(
        count_rejected_lines_by_reason(spark, write_files(tmp_path, EDGE_CASE_FILES))
    ) == [
        ("Licencias_Locales extra+1.csv", "not valid UTF-8", 1, 4),
        ("Licencias_Locales extra+1.csv", "unreadable id_local", 1, 6),
        ("Terrazas_1234567_202301.csv", "more fields than the header", 1, 6),
        ("Terrazas_1234567_202301.csv", "unclosed quote", 1, 5),
        ("Terrazas_1234567_202301.csv", "unreadable id_local", 2, 7),
        ("books_odd.json", "not a JSON object", 5, 4),
        ("books_odd.json", "not valid UTF-8", 1, 7),
    ]


def test_parses_large_quoted_field_with_custom_separator(spark, tmp_path):
    note = 'say "hi"| ' * 50_000
    source = write_files(
        tmp_path, {"notes": [b'"Note"|n', b'"%s"|1' % note.replace('"', '""').encode()]}
    )
    parsed = DelimitedFormat(separator="|").parse(
        LandedFiles(spark, source).lines(), {"note": "string", "n": "bigint"}
    )
    assert collect_sorted_rows(parsed.accepted) == [("notes", 2, note, 1)]


def test_scans_infer_schema_with_header_drift(spark, tmp_path):
    files = {
        "Terrazas_1.csv": [b"Id;Area;m.2;Name", b"1;1,5;2;CA\xd1\xd3N"],
        "Terrazas_2.csv": [b"m.2;id", b"2.5;NA"],
        "Licencias_Locales_1.csv": [b"\xef\xbb\xbfid;name", b"1;Caf\xc3\xa9", b"2;Bar"],
        "Licencias_Locales_2.csv": [b"name;id;floor", b"Bar;2;", b"Bar;2;3"],
    }
    source = write_files(tmp_path, files)
    terraces_df = scans.scan_latin1_files(spark, source).drop("file_name", "line_no")
    assert terraces_df.dtypes == [
        ("area", "string"),
        ("id", "bigint"),
        ("m.2", "double"),
        ("name", "string"),
    ]
    assert collect_sorted_rows(terraces_df) == [
        (None, None, 2.5, None),
        ("1,5", 1, 2.0, "CAÑÓN"),
    ]
    assert scans.scan_utf8_files(spark, source).count() == 4
    assert collect_sorted_rows(merge_family_files(spark, source)) == [
        (None, "1", "Café"),
        (None, "2", "Bar"),
        ("3", "2", "Bar"),
    ]


def test_json_scan_infers_schema_and_reads_mixed_types_as_strings(spark, tmp_path):
    lines = [
        b'{"id": 1, "n": 1, "tags": [], "ok": true}',
        b'{"id": {"$oid": "f"}, "n": 2.5, "tags": ["a"], "ok": null}',
        b"{",
    ]
    books_df = scans.scan_json_files(
        spark, write_files(tmp_path, {"books.json": lines})
    ).drop("file_name", "line_no")
    assert books_df.dtypes == [
        ("id", "string"),
        ("n", "double"),
        ("ok", "boolean"),
        ("tags", "array<string>"),
    ]
    assert collect_sorted_rows(books_df) == [
        ("1", 1.0, True, []),
        ('{"$oid":"f"}', 2.5, None, ["a"]),
    ]


@pytest.mark.parametrize(
    ("scan", "dataset", "file"),
    [
        (
            scans.scan_latin1_files,
            "terraces",
            {"Terrazas": [b"a", b"1", b"2;3", b'"4']},
        ),
        (
            scans.scan_utf8_files,
            "licences",
            {"Licencias_Locales": [b"a", b"1", b"\xe9", b"2;3"]},
        ),
        (
            scans.scan_json_files,
            "books",
            {"books": [b"", b'{"a": 0, "a": 1}', b"[]", b"{"]},
        ),
    ],
)
def test_scan_quarantines_malformed_lines_or_raises_in_strict_mode(
    spark, tmp_path, target, scan, dataset, file
):
    source = write_files(tmp_path / "in", file)
    with pytest.raises(UnparseableValuesError):
        scan(spark, source, target.path, strict=True)
    with pytest.raises(MissingInputError):
        scan(
            spark,
            write_files(tmp_path / "wrong", {"readme.txt": [b"x"]}),
            target.path,
            strict=True,
        )
    assert collect_sorted_rows(
        scan(spark, source, target.path).select("line_no", "a")
    ) == [(2, 1)]
    assert collect_sorted_rows(
        target.quarantine(f"{dataset}_scanned").read().select("line_no")
    ) == [(3,), (4,)]


def test_handles_oversized_integers_and_duplicate_keys_in_json(spark, tmp_path):
    oversized_id = "9" * 45
    lines = [
        f'{{"_id": {oversized_id}, "pageCount": {2**63}}}'.encode(),
        b'{"_id": 100000000000000000000.0, "pageCount": 1, "pageCount": 2}',
    ]
    source = write_files(tmp_path, {"books.json": lines})
    books_df = ingest_books_jsonl(spark, source).select(
        "line_no", "source_id", "page_count"
    )
    assert collect_sorted_rows(books_df) == [(1, oversized_id, None), (2, None, 2)]
    field_types_df = infer_json_field_types(spark, source)
    assert collect_sorted_rows(field_types_df) == [
        ("_id", "float", 1, 1),
        ("_id", "integer", 1, 1),
        ("pageCount", "integer", 2, 1),
    ]


def read_premises_ids(spark, source: Path, target) -> list[int]:
    premises_df = ingest_premises_csv(spark, str(source), target.path)
    return sorted(row.id_local for row in premises_df.collect())


def test_incremental_run_ingests_only_new_files(spark, tmp_path, target):
    source = tmp_path / "in"
    write_files(source, {"Locales_1.csv": [b"id_local", b"1", b"uno"]})
    assert read_premises_ids(spark, source, target) == [1]
    write_files(
        source,
        {"Locales_1.csv": [b"id_local", b"99"], "Locales_0.csv": [b"id_local", b"2"]},
    )
    assert read_premises_ids(spark, source, target) == [1, 2]
    assert read_premises_ids(spark, source, target) == [1, 2]
    assert target.quarantine("premises_lines").read().count() == 1


def test_loads_new_files_beyond_batch_limit_without_reopening_old_files(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(loader, "FILES_PER_INTAKE", 2)
    source = tmp_path / "in"
    source.mkdir()
    (source / "Locales_9.csv.gz").write_bytes(gzip.compress(b"id_local\n9\n"))
    assert read_premises_ids(spark, source, target) == [9]
    new_files = {
        f"Locales_{index}.csv": [b"id_local;extra_%d" % index, b"%d;x" % index]
        for index in range(3)
    }
    write_files(source, new_files | {"Locales_9.csv.gz": [b"no longer gzip"]})
    assert read_premises_ids(spark, source, target) == [0, 1, 2, 9]
    assert collect_sorted_rows(
        target.table("premises").read().filter("extra_2 = 'x'").select("id_local")
    ) == [(2,)]


@pytest.mark.parametrize("is_first_run", [True, False])
def test_failed_ingestion_recovers_on_next_run(
    spark, tmp_path, target, monkeypatch, is_first_run
):
    source = tmp_path / "in"
    original_commit = Table.commit
    if not is_first_run:
        write_files(source, {"Locales_0.csv": [b"id_local"]})
        read_premises_ids(spark, source, target)

    def fail_premises_commit(table, *args, **kwargs):
        if table.path == target.table("premises").path:
            raise ConnectionError
        return original_commit(table, *args, **kwargs)

    write_files(source, {"Locales_1.csv": [b"id_local", b"1", b"uno"]})
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "commit", fail_premises_commit)
        read_premises_ids(spark, source, target)
    write_files(source, {"Locales_2.csv": [b"id_local", b"2"]})
    assert read_premises_ids(spark, source, target) == [1, 2]
    assert target.quarantine("premises_lines").read().count() == 1
