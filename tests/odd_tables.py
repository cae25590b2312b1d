"""The smallest sample tables, extended with edge-case rows. All added values are synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import TABLES, read_sample_table, write_source

EDGE_CASE_STRINGS = (
    None,
    "",
    "  ",
    "nan",
    "NA",
    " Dos  ESPACIOS\x1f",
    'a,"b"\\',
    "line\r\nbreak\n",
    "ñ",
    "ñ",
    "😀",
    "～",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "0",
    "-1",
    ",5",
    "7,",
    " +3.25 ",
    "1e2",
    "1e999",
    "NaN",
    "14d",
    "1.204,50",
    "\t4",
    "5\n",
    "٣",
)
EDGE_CASE_DATES = (
    None,
    "",
    "1/2/2021",
    "01/02/2021",
    "31/02/2019",
    "3/4/19",
    "1/1/0001",
    "1/1/0000",
    "10/10/1582",
    " 1/2/2021",
)
EDGE_CASE_ARRAYS = (
    None,
    [],
    [None],
    [""],
    ["Ana  Roca", " ana roca", None],
    ['Co"ma\t', "Ana Roca"],
)

EDGE_CASES_BY_COLUMN = {
    "id_local": (None, -7, 0, 1),
    "id_terraza": (None, 0, 1, -3),
    "superficie_es": EDGE_CASE_NUMBERS,
    "coordenada_x_local": EDGE_CASE_NUMBERS,
    "coordenada_y_local": EDGE_CASE_NUMBERS,
    "fecha_dec_lic": EDGE_CASE_DATES,
    "fachada_m": (None, math.nan, 0.0, -1.0, -0.5, -2.0),
    "authors": EDGE_CASE_ARRAYS,
    "categories": EDGE_CASE_ARRAYS,
    "pub_info": (
        None,
        {"date_text": None, "edition": None},
        {"date_text": "AYER", "edition": 0},
    ),
}
EDGE_CASE_INTEGERS = (None, 0, -1, -2, 12)
LINEAGE_COLUMNS = ("row_no", "source_file", "landed_at", "snapshot_month")

# Deliberately malformed files.
EDGE_CASE_FILES = {
    "Terrazas_1234567_202301.csv": (
        b"ID_LOCAL;Superficie_ES;rotulo;desc_barrio_local",
        b' +5 ;"1,5";"a;""b""";CA\xd1\xd3N',
        b';"NA";back\\slash',
        b"5;s/d",
        b'5;1;5" pipe;"never closed',
        b"5;1;x;y;",
        b"9223372036854775808;1",
        b"",
        b" ",
    ),
    "Licencias_Locales extra+1.csv": (
        b"\xef\xbb\xbfid_local;Fecha_Dec_Lic;rotulo",
        b"5;1/2/2021;Caf\xc3\xa9",
        b"5;2/2/2021;Caf\xc3\xa9",
        b"5;1/2/2021;Caf\xe9",
        b"NULL;;",
        b"5.0;1/2/2021",
    ),
    "Locales_only_header.csv": (b"id_local;never_filled",),
    "books_odd.json": (
        b'{"_id": "7", "title": 5, "pageCount": "12", "authors": ["a", null, ""], "categories": ["a", 1]}',
        b'{"_id": {"$oid": 3}, "pageCount": 12.0, "published": "2020", "status": null, "Title": "other case"}',
        b'{"_id": -4, "title": "\\u00f1\\n\\"", "pageCount": 1e2, "authors": [], "published": {"$date": 1}}',
        b'{"_id": 1} trailing',
        b'{"_id": 1}{"_id": 2}',
        b'{"_id": 1, "title": "cut',
        b'{"title": "Caf\xe9"}',
        b"[1, 2]",
        b"null",
        b" {} ",
        b"",
    ),
}


def write_edge_case_source(folder: Path) -> str:
    rng = random.Random(1)
    tables = {
        name: _add_edge_case_rows(read_sample_table(name), rng)
        for name in TABLES
        if name != "landing_lines"
    }
    lines = read_sample_table("landing_lines").to_pylist() + build_landing_lines(
        EDGE_CASE_FILES
    )
    lines.append(
        {"file_name": "Locales_without_header.csv", "line_no": 2, "raw_line": b"1;2"}
    )
    return write_source(folder, landing_lines=lines, **tables)


def build_landing_lines(files: dict[str, tuple[bytes, ...]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _add_edge_case_rows(table, rng: random.Random) -> list[dict]:
    """Add row copies with edge-case values, then shuffle. Half the copies get a row_no below every original row."""
    rows = table.to_pylist()
    max_row_no = max(row["row_no"] for row in rows)
    for i, original in enumerate(rng.choices(rows, k=200), start=1):
        row = {**original, "row_no": max_row_no + i if i % 2 else -i}
        for field in table.schema:
            if field.name not in LINEAGE_COLUMNS and rng.random() < 0.2:
                default_cases = (
                    EDGE_CASE_STRINGS if field.type == "string" else EDGE_CASE_INTEGERS
                )
                row[field.name] = rng.choice(
                    EDGE_CASES_BY_COLUMN.get(field.name, default_cases)
                )
        if "landed_at" in row:
            row["landed_at"] += timedelta(days=rng.choice((-90, 0, 90)))
            rows.append(row)
        rows.append(row)
    rng.shuffle(rows)
    return rows
