"""Test CSV records with line breaks in quoted fields. The truncated records are synthetic test data."""

import csv
import io
import random

import pytest

from kerbstone.plans.intake.ingest import (
    ingest_licence_notes,
    ingest_licences_csv,
    ingest_terraces_csv,
)
from kerbstone.sources.delimited import DelimitedFormat
from kerbstone.sources.landing import LandedFiles
from kerbstone.sources.multiline import assemble_records
from kerbstone.storage.scratch import ScratchSpace
from tests.support import overridden, collect_sorted_rows, write_files


@pytest.mark.parametrize("lines_per_block", [3, 1000])
def test_records_match_csv_reader_across_splits_and_blocks(
    spark, tmp_path, lines_per_block
):
    rng, buffer = random.Random(2), io.StringIO()
    buffer.write("a;b\n")
    for _ in range(150):
        fields = [
            "".join(rng.choices('ñ";\n\n\r\\ ', k=rng.randrange(7))) for _ in range(2)
        ]
        csv.writer(buffer, delimiter=";").writerow(fields)
        buffer.write(rng.choice(["", "", "\n", '5" pipe;x\n']))
    (tmp_path / "notes.csv").write_bytes(buffer.getvalue().encode())

    reader = csv.reader(io.StringIO(buffer.getvalue(), "\n"), delimiter=";")
    expected = []
    lines_read = 0
    for fields in reader:
        if fields:
            position = len(expected), lines_read + 1, reader.line_num - lines_read
            expected.append(
                ("notes.csv", *position, *(field or None for field in fields))
            )
        lines_read = reader.line_num

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}), ScratchSpace(
        spark
    ) as scratch:
        lines_df = LandedFiles(spark, str(tmp_path), scratch).lines(
            line_feeds_only=True
        )
        parsed = DelimitedFormat(multiline=True).parse(
            assemble_records(lines_df, ";", scratch, lines_per_block), {}, scratch
        )
        assert collect_sorted_rows(parsed.accepted) == expected[1:]


def test_quoted_line_break_is_loaded_in_multiline_mode_and_quarantined_otherwise(
    spark, tmp_path, target
):
    lines = [
        b"id_local;rotulo;observaciones",
        b'1;"Bar',
        b'Sol";NA',
        b'2;"cut',
        b"3;off",
    ]
    source = write_files(tmp_path / "in", {"Licencias_Locales.csv": lines})

    def read_rejected_lines() -> list[tuple]:
        return collect_sorted_rows(
            target.quarantine("licences_lines").read().select("line_no", "reason")
        )

    expected_record = (
        "Licencias_Locales.csv",
        1,
        2,
        2,
        1,
        None,
        None,
        "Bar\nSol",
        None,
    )
    assert collect_sorted_rows(ingest_licence_notes(spark, source, target.path)) == [
        expected_record
    ]
    assert read_rejected_lines() == [(4, "unclosed quote"), (5, "unclosed quote")]
    assert collect_sorted_rows(
        ingest_licences_csv(spark, source, target.path).select("id_local")
    ) == [(3,)]
    assert read_rejected_lines() == [
        (2, "unclosed quote"),
        (3, "unreadable id_local"),
        (4, "unclosed quote"),
    ]


def test_decodes_multiline_latin1_records(spark, tmp_path):
    source = write_files(
        tmp_path,
        {"Terrazas.csv": [b"id_local;rotulo", b'1;"ca\xf1a', b'""dos"""', b"NA;null"]},
    )
    terraces_df = ingest_terraces_csv(spark, source, multiline=True).select(
        "line_no", "id_local", "rotulo"
    )
    assert collect_sorted_rows(terraces_df) == [(2, 1, 'caña\n"dos"'), (4, None, None)]
