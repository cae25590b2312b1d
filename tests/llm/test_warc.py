"""The URLs and corrupt archives in these tests are synthetic."""

import gzip
import random
import zlib

import pytest

from kerbstone.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from kerbstone.llm.warc_records import decode_records, encode_record
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

PAGE = "<p>ñ\r\n\r\nWARC/1.1\r\n\x00</p>" * 10


def record(record_type: str, record_id: str, *concurrent_ids: str) -> bytes:
    links = {
        "WARC-Concurrent-To": "\r\nWARC-Concurrent-To: ".join(
            f"<{other_id}>" for other_id in concurrent_ids
        )
    }
    return encode_record(
        {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>", **links},
        record_id.encode(),
    )


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, tmp_path):
    rows = [
        (2, PAGE, "http://a.example/x y\r\n?q#f"),
        (1, PAGE, None),
        (None, PAGE, ""),
        *[(3, None, "ñ")] * 2,
    ]
    pages = documents(spark, rows, "url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    write_archives(pages, str(tmp_path / "out"))
    captures = assemble_captures(read_records(spark, str(tmp_path / "out")))

    assert collect_sorted_rows(resolve_revisits(captures).drop("payload_digest")) == [
        (None, 240, "revisit", 1, "about:blank"),
        (1, 240, "response", None, "about:blank"),
        (2, 240, "revisit", 1, "http://a.example/x%20y%0D%0A?q#f"),
        (3, 0, "response", None, "%C3%B1"),
    ]
    captures_by_page = {
        row.metadata[0].fields.get("page-id"): row for row in captures.collect()
    }
    assert (
        captures_by_page["1"].response.payload,
        captures_by_page["2"].response.payload,
    ) == (PAGE.encode(), b"")
    (request,) = captures_by_page["2"].requests
    assert (request.start_line, request.fields) == (
        "GET /x%20y%0D%0A?q HTTP/1.1",
        {"host": "a.example"},
    )

    members = []
    for remaining in (
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 15 and all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_assembles_captures_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    first = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("response", "a2"),
        record("request", "q2", "a2"),
    ]
    second = [
        record("response", "a1", "q1"),
        record("metadata", "m1", "gone", "a1"),
        record("metadata", "m2", "q1"),
    ]
    (tmp_path / "1.warc.gz").write_bytes(
        b"".join([*first, record("request", "lonely", "gone")])
    )
    (tmp_path / "2.warc").write_bytes(gzip.decompress(b"".join([*second, *first])))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    result = captures.select(
        "capture_id", "response.payload", "requests.record_id", "metadata.payload"
    )
    assert sorted(map(tuple, result.collect())) == [
        ("a1", b"a1", ["q1"], [b"m1", b"m2"]),
        ("a2", b"a2", ["q2"], []),
        ("lonely", None, ["lonely"], []),
    ]


def test_decoder_reports_corrupt_data_and_resumes():
    valid = record("response", "a")
    uncompressed = gzip.decompress(valid)
    corrupt = (
        b"junk\nmore junk\n"
        + b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n"
        + uncompressed
        + uncompressed[:-5]
    )
    errors = [rec.error for rec in decode_records(corrupt)]
    assert errors == [
        "bytes outside a record",
        "unusable Content-Length",
        None,
        "cut-off block",
    ]
    assert [rec.error for rec in decode_records(valid + valid[:30])] == [
        None,
        "broken compression",
    ]
    assert not list(decode_records(b""))


def test_corrupt_gzip_member_does_not_affect_other_records():
    first, middle, last = (record("response", record_id) for record_id in "abc")
    for offset in range(1, len(middle)):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0xFF]) + middle[offset + 1 :]
        )
        for corrupt in (flipped, middle[:offset]):
            actual = [
                rec.error or rec.block for rec in decode_records(first + corrupt + last)
            ]
            assert actual in ([b"a", "broken compression", b"c"], [b"a", b"b", b"c"])


@pytest.mark.parametrize("n_bytes", [0, 5 << 20])
def test_rejects_record_with_checksum_mismatch(n_bytes):
    member = gzip.compress(
        gzip.decompress(encode_record({}, b"true" + bytes(n_bytes))), compresslevel=0
    )
    decoded = decode_records(member.replace(b"true", b"fake") + record("response", "a"))
    assert [rec.block for rec in decoded if not rec.error] == [b"a"]


@pytest.mark.parametrize("member_bytes", [1000, 1 << 30])
def test_records_may_span_or_share_padded_gzip_members(member_bytes):
    blocks = [b"", random.Random(1).randbytes(3 << 20), b"last"]
    raw = gzip.decompress(b"".join(encode_record({}, block) for block in blocks))
    members = [
        gzip.compress(raw[start : start + member_bytes], 1)
        for start in range(0, len(raw), member_bytes)
    ]
    archive = b"\0\0".join([gzip.compress(b""), *members, b""])
    assert [rec.error or rec.block for rec in decode_records(archive)] == blocks
