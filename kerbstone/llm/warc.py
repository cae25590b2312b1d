"""Write pages as WARC archives, read archives, and assemble their records into one nested row per capture."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.llm.documents import text_or_empty, workspace
from kerbstone.llm.skew import skew_aware_lookup
from kerbstone.llm.warc_records import (
    WarcRecord,
    decode_records,
    encode_record,
    parse_fields,
)
from kerbstone.llm.words import CHUNK_BYTES, ROW_BYTES, iter_chunks
from kerbstone.operators.joins import null_safe_join
from kerbstone.storage.folder import Folder
from kerbstone.storage.scratch import materialise

MIN_REVISIT_BYTES = 100
CAPTURES_PER_ARCHIVE = 10_000
PAGE_ID_FIELD = "page-id"

# Record types that contain or reference the fetched content.
RESPONSE_TYPES = ("response", "revisit", "resource")
RECORD_SCHEMA = (
    "archive string, record_no bigint, record_id string, record_type string, concurrent_to array<string>, "
    "refers_to string, target_uri string, captured_at string, start_line string, fields map<string, string>, "
    "payload binary, payload_bytes bigint, payload_digest string, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH_PATTERN = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_RECORD_ID_PATTERN = re.compile(r"[^<>,\s]+")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each page (`page_id`, `url`, `html`) as a capture to `.warc.gz` files. `folder` must not exist yet.

    A capture consists of a request, a response, and a metadata record with the page id. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last) gets the response and the others
    get revisit records. Null html becomes an empty payload and a null URL becomes about:blank. Record ids are
    deterministic, so duplicate rows produce identical captures. Spark commits the files, so task retries do not
    duplicate output.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    url = text_or_empty("url")
    html = text_or_empty("html")
    page_key = F.struct(
        F.isnull("page_id").alias("lacks_id"),
        page_id,
        F.xxhash64(url).alias("url_hash"),
    )
    keyed_pages = pages.select(
        page_key.alias("page"),
        url.alias("url"),
        html.alias("text"),
        F.sha2(html, 256).alias("digest"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            captures = [
                _strip_trailing_null_byte(_encode_capture(date=date, **row))
                for row in chunk.to_pylist()
            ]
            yield pa.record_batch({"capture": pa.array(captures, pa.binary())})

    with workspace(pages.sparkSession) as scratch:
        by_digest = keyed_pages.where(
            F.octet_length("text") >= min_revisit_bytes
        ).groupBy("digest")
        originals = by_digest.agg(
            F.min("page").alias("original"), F.count("*").alias("n_pages")
        )
        with_originals = skew_aware_lookup(
            keyed_pages,
            scratch.keep(originals.where(F.col("n_pages") > 1)),
            ["digest"],
            "n_pages",
        )
        captures = (
            with_originals.drop("n_pages")
            .mapInArrow(encode, "capture binary")
            .select(F.col("capture").cast("string"))
        )
        captures.write.option("maxRecordsPerFile", CAPTURES_PER_ARCHIVE).text(
            folder, "none", lineSep="\0"
        )
    output_dir = Folder(pages.sparkSession, folder)
    for name in output_dir.names("part-*.txt"):
        output_dir.move_in(output_dir / name, name.removesuffix(".txt") + ".warc.gz")


def read_records(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives at `path` into one `RECORD_SCHEMA` row per record.

    `start_line` and `fields` hold an HTTP message's start line and headers, or the content of a metadata record.
    The payload is not decoded, and its size and SHA-256 digest are computed even if it is not returned. Corrupt
    data produces a row with an `error`. Each task holds one archive in memory at a time, still compressed, and
    each archive must be under 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record_no, record in enumerate(
                    decode_records(content.as_py()), start=1
                ):
                    rows.append(
                        {
                            "archive": archive_path,
                            "record_no": record_no,
                            **_record_to_row(record, with_payload),
                        }
                    )
                    n_bytes += len(record.block) + ROW_BYTES
                    if n_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(decode, RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: `capture_id`, the `response`, and the `requests` and `metadata` arrays.

    A request or metadata record is assigned to the response, revisit or resource linked to it by WARC-Concurrent-To
    in either direction or, failing that, to one two hops away. Ties go to the smallest id. An unmatched record
    becomes a capture without a response. Records are deduplicated by id, and a missing id falls back to the archive
    path and record number. Corrupt records and other record types are excluded and left to the caller.
    """
    fallback_id = F.concat_ws("#", "archive", "record_no")
    valid_records = records.where(
        F.isnull("error")
        & F.col("record_type").isin(*RESPONSE_TYPES, "request", "metadata")
    )
    valid_records = materialise(
        valid_records.withColumn(
            "record_id", F.coalesce("record_id", fallback_id)
        ).drop("error")
    )
    is_response = F.col("record_type").isin(*RESPONSE_TYPES)

    directed_edges = valid_records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))

    def propagate_capture_ids(sources: DataFrame, hops: int) -> DataFrame:
        neighbours = null_safe_join(
            edges,
            sources.select(F.col("record_id").alias("other"), "capture_id"),
            ["other"],
        )
        return neighbours.groupBy("record_id").agg(
            F.lit(hops).alias("hops"), F.min("capture_id").alias("capture_id")
        )

    one_hop = propagate_capture_ids(
        valid_records.where(is_response)
        .select("record_id", F.col("record_id").alias("capture_id"))
        .distinct(),
        1,
    )
    nearest_capture_id = F.min(F.struct("hops", "capture_id"))["capture_id"].alias(
        "found"
    )
    assignments = (
        one_hop.unionByName(propagate_capture_ids(one_hop, 2))
        .groupBy("record_id")
        .agg(nearest_capture_id)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        record = F.struct(*df.drop("concurrent_to").columns)
        return df.groupBy("record_id").agg(
            F.min_by(record, F.struct("archive", "record_no")).alias("record")
        )

    def collect_records(record_type: str) -> Column:
        collected = F.collect_list(
            F.when(F.col("record.record_type") == record_type, F.col("record"))
        )
        return F.array_sort(
            collected,
            lambda a, b: F.when(a["record_id"] < b["record_id"], -1).otherwise(1),
        )

    non_responses = deduplicate(valid_records.where(~is_response)).join(
        assignments, "record_id", "left"
    )
    related_records = non_responses.groupBy(
        F.coalesce("found", "record_id").alias("capture_id")
    ).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    captures = (
        deduplicate(valid_records.where(is_response))
        .toDF("capture_id", "response")
        .join(related_records, "capture_id", "full")
    )
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per capture that has a response, with revisits resolved to their original capture.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A revisit
    gets the original's payload size and digest, and the original's page id as `refers_to`. All three are null if
    the original is not in `captures`.
    """
    page_id = F.get("metadata", 0)["fields"][PAGE_ID_FIELD].try_cast("bigint")
    payload_info = F.struct(
        page_id.alias("page_id"), "response.payload_bytes", "response.payload_digest"
    ).alias("own")
    responses = captures.where(F.isnotnull("response"))
    responses = materialise(
        responses.select(
            "capture_id",
            payload_info,
            "response.record_type",
            "response.refers_to",
            "response.target_uri",
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = responses.where(is_revisit)
    originals = responses.select("capture_id", "own").toDF("refers_to", "original")
    originals_lookup = materialise(
        revisits.groupBy("refers_to").count().join(originals, "refers_to", "left")
    )
    resolved = skew_aware_lookup(revisits, originals_lookup, ["refers_to"], "count")
    resolved_info = F.when(is_revisit, F.col("original")).otherwise(F.col("own"))
    return resolved.unionByName(
        responses.where(~is_revisit), allowMissingColumns=True
    ).select(
        "own.page_id",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["payload_digest"].alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def _encode_capture(
    page: dict, url: str, text: str, digest: str, original: dict | None, date: str
) -> bytes:
    def build_record_id(page_key: dict, role: str) -> str:
        name = f"{role} {page_key['page_id']} {page_key['url_hash']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    uri = quote(url, _URI_PUNCTUATION) or "about:blank"
    payload = text.encode()
    response_id = build_record_id(page, "answer")

    def build_record(
        record_type: str, content_type: str, block: bytes, extra_fields: dict[str, str]
    ) -> bytes:
        record_id = (
            response_id
            if record_type in RESPONSE_TYPES
            else build_record_id(page, record_type)
        )
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return encode_record(
            fields | extra_fields | {"Content-Type": content_type}, block
        )

    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    response_type = "response"
    response_fields = {"WARC-Payload-Digest": f"sha256:{digest}"}
    if original not in (None, page):
        response_type, payload = "revisit", b""
        response_fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original, "answer"),
        }
    host, path = _HOST_AND_PATH_PATTERN.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page["lacks_id"] else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    concurrent_to = {"WARC-Concurrent-To": response_id}
    return (
        build_record(
            "request",
            "application/http; msgtype=request",
            request.encode(),
            concurrent_to,
        )
        + build_record(
            response_type,
            "application/http; msgtype=response",
            http_header.encode() + payload,
            response_fields,
        )
        + build_record(
            "metadata", "application/warc-fields", metadata.encode(), concurrent_to
        )
    )


def _strip_trailing_null_byte(capture: bytes) -> bytes:
    """Strip the final null byte, which Spark's text writer adds back as the line separator.

    The text writer supports any file system but appends a separator to every row. A capture already ends in a null
    byte: its last gzip member is small, so the most significant byte of the length in the gzip trailer is zero.
    """
    return capture.removesuffix(b"\0")


def _record_to_row(record: WarcRecord, with_payload: bool) -> dict:
    header = record.fields
    payload = record.block
    start_line = None
    fields = None
    content_type = header.get("content-type", "")
    if content_type.startswith("application/http"):
        header_end = _HEADER_END_PATTERN.search(payload)
        first_line, _, header_lines = payload[: header_end.start()].partition(b"\n")
        start_line = first_line.decode(errors="replace").strip()
        fields = parse_fields(header_lines)
        payload = payload[header_end.end() :]
    elif content_type.startswith("application/warc-fields"):
        fields = parse_fields(payload)
    return {
        "record_id": header.get("warc-record-id", "").strip("<>") or None,
        "record_type": header.get("warc-type"),
        "concurrent_to": _RECORD_ID_PATTERN.findall(
            header.get("warc-concurrent-to", "")
        ),
        "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": header.get("warc-target-uri"),
        "captured_at": header.get("warc-date"),
        "start_line": start_line,
        "fields": fields,
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": (
            hashlib.sha256(payload).hexdigest()
            if header.get("warc-type") in RESPONSE_TYPES
            else None
        ),
        "error": record.error,
    }
