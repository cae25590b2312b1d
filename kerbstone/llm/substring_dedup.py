"""Exact substring deduplication: remove passages that also occur in an earlier document.

A hash prefilter first discards suffixes that cannot repeat because even a short hash of their first window is
unique. The remaining candidates are extracted as passages, and word-level suffix trees over those passages find
the repeats. Hashes only select candidates; they never determine that two passages are equal.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import total
from kerbstone.llm.documents import (
    KEY_TYPE,
    document_key,
    hint_shuffle_join,
    text_or_empty,
    workspace,
)
from kerbstone.llm.suffix_trees import SUFFIXES_PER_GROUP, find_maximal_repeats
from kerbstone.llm.words import (
    to_list_array,
    iter_chunks,
    counts_to_offsets,
    run_offsets,
    mix64,
    split_words,
    word_byte_offsets,
)
from kerbstone.storage.scratch import ScratchSpace, materialise

MIN_WORDS = 13
# Approximate amount of text whose hashes a prefilter task holds in memory at once.
BYTES_PER_BUCKET = 8 << 20
# Maximum occurrences of one window that a chunk sends to a hash bucket. More frequent windows become candidates.
MAX_REPEATS_WITHIN_DOC = 64

# Each row packs many windows. A known candidate is flagged by storing its `start` as the negative value `~start`.
_BUCKETED_WINDOWS_SCHEMA = (
    "bucket bigint, tags array<int>, doc_ids array<bigint>, starts array<int>"
)
_RUNS_SCHEMA = "doc_id bigint, runs array<struct<start: int, end: int, kin: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Return `doc_id`, the remaining `text`, the removed `spans` and their word count `n_removed` for each input row.

    A word is removed if it is part of a run of at least `min_words` words that also occurs in a document with a
    smaller id. A span is a maximal range of such words, given as zero-based positions [`start`, `end`). Remaining
    words keep their trailing whitespace. Runs are matched against the original input, and repeats within a document
    or between rows with the same id are kept. Rows with a null id are excluded from matching. `suffixes_per_group`
    and `bytes_per_bucket` bound memory use and do not affect the result.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        passages = _find_candidate_passages(
            texts.filter(~F.col("key.lacks_id")), min_words, bytes_per_bucket, scratch
        )
        repeats = materialise(
            find_maximal_repeats(passages, min_words, scratch, suffixes_per_group)
        )

    deduplicated_text = F.arrow_udf(_remove_spans, "string")(
        F.when(F.isnotnull("spans"), F.col("text")), "spans"
    )
    spans = F.coalesce("spans", F.array())
    return texts.join(hint_shuffle_join(repeats), "key", "left").select(
        "key.doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        spans.alias("spans"),
        F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
    )


def _find_candidate_passages(
    texts: DataFrame, window_size: int, bytes_per_bucket: int, scratch: ScratchSpace
) -> DataFrame:
    """Return maximal runs of candidate windows. They cover all cross-document repeats, with few false positives."""
    texts = texts.withColumn("doc_id", F.col("key.doc_id"))
    n_bytes = texts.agg(total(F.octet_length("text"))).first()[0]
    n_buckets = max(
        math.ceil(n_bytes / bytes_per_bucket),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _hash_and_bucket_windows(chunk, window_size, n_buckets)
            for chunk in iter_chunks(batches)
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_passages(chunk, window_size) for chunk in iter_chunks(batches))

    by_hash = (
        texts.select("doc_id", "text")
        .mapInArrow(hash_windows, _BUCKETED_WINDOWS_SCHEMA)
        .groupBy("bucket")
    )
    by_document = by_hash.applyInArrow(
        lambda bucket: _find_shared_windows(bucket, n_buckets), _BUCKETED_WINDOWS_SCHEMA
    ).groupBy("bucket")
    runs = scratch.keep(
        by_document.applyInArrow(
            lambda bucket: _merge_windows_into_runs(bucket, window_size), _RUNS_SCHEMA
        )
    )
    candidates = texts.join(hint_shuffle_join(runs), "doc_id")
    return scratch.keep(
        candidates.mapInArrow(
            extract_passages, f"key {KEY_TYPE}, start int, kin int, text string"
        )
    )


def _hash_and_bucket_windows(
    chunk: pa.RecordBatch, window_size: int, n_buckets: int
) -> pa.RecordBatch:
    """Bucket a chunk's windows by the high 32 bits of their hash, and tag them with the low 32 bits.

    A window that occurs in several documents of the chunk, or very often in one, is flagged as a candidate
    immediately. Its occurrences are bucketed by document id and only one representative goes to its hash bucket,
    so even a very common passage causes no skew.
    """
    row_indices, starts, hashes = split_words(chunk["text"]).windows(window_size)
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    order, offsets, is_shared = _group_windows_by_hash(hashes, doc_ids)
    is_candidate = is_shared | (np.diff(offsets) > MAX_REPEATS_WITHIN_DOC)
    candidates = order[np.repeat(is_candidate, np.diff(offsets))]
    representatives = order[offsets[:-1][is_candidate]]
    indices = np.concatenate([np.arange(len(hashes)), representatives])
    bucket_keys = hashes[indices] >> np.uint64(32)
    bucket_keys[candidates], starts[candidates] = (
        mix64(doc_ids[candidates].view(np.uint64)),
        ~starts[candidates],
    )
    return _pack_buckets(
        bucket_keys, n_buckets, hashes[indices], doc_ids[indices], starts[indices]
    )


def _find_shared_windows(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Keep windows that share a tag with another document or a known candidate, and rebucket them by document id."""
    tags, doc_ids, starts = _unpack_bucket(bucket)
    order, offsets, is_shared = _group_windows_by_hash(tags, doc_ids)
    is_candidate = np.empty(len(tags), bool)
    is_candidate[order] = np.repeat(
        is_shared | (np.minimum.reduceat(starts[order], offsets[:-1]) < 0),
        np.diff(offsets),
    )
    tags = tags[is_candidate]
    doc_ids = doc_ids[is_candidate]
    starts = starts[is_candidate]
    return pa.table(
        _pack_buckets(
            mix64(doc_ids.view(np.uint64)),
            n_buckets,
            tags,
            doc_ids,
            np.maximum(starts, ~starts),
        )
    )


def _merge_windows_into_runs(bucket: pa.Table, window_size: int) -> pa.Table:
    """Merge each document's consecutive windows into runs. `kin` is a run's MinHash, which similar runs tend to share."""
    tags, doc_ids, starts = _unpack_bucket(bucket)
    order = np.lexsort((starts, doc_ids))
    tags = tags[order]
    doc_ids = doc_ids[order]
    starts = starts[order]
    offsets = np.union1d(run_offsets(doc_ids), np.flatnonzero(np.diff(starts) > 1) + 1)
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    fields = (
        starts[first_indices],
        starts[last_indices] + window_size,
        np.minimum.reduceat(tags, first_indices),
    )
    runs = pa.StructArray.from_arrays(fields, ["start", "end", "kin"])
    doc_offsets = run_offsets(doc_ids[first_indices])
    return pa.table(
        {
            "doc_id": doc_ids[first_indices[doc_offsets[:-1]]],
            "runs": to_list_array(runs, doc_offsets),
        }
    )


def _extract_passages(chunk: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Extract the text of each run. Rows with the same id share their runs, so runs are clamped to the text length."""
    passages = []
    for row_index, (text, runs) in enumerate(
        zip(chunk["text"].cast(pa.binary()).to_pylist(), chunk["runs"], strict=True)
    ):
        byte_offsets = word_byte_offsets(text)
        for start, end, min_hash in zip(
            *(field.to_pylist() for field in runs.values.flatten()), strict=True
        ):
            if (end := min(end, len(byte_offsets) - 1)) - start >= window_size:
                passages.append(
                    (
                        row_index,
                        start,
                        min_hash,
                        text[byte_offsets[start] : byte_offsets[end]],
                    )
                )
    passage_type = pa.struct(
        {"row": pa.int32(), "start": pa.int32(), "kin": pa.int32(), "text": pa.string()}
    )
    batch = pa.RecordBatch.from_struct_array(pa.array(passages, passage_type))
    return batch.set_column(0, "key", chunk["key"].take(batch["row"]))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, row_spans: pa.Array) -> bytes:
        byte_offsets = word_byte_offsets(text)
        starts, ends = (byte_offsets[field.to_numpy()] for field in row_spans.flatten())
        return b"".join(
            text[start:end]
            for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
        )

    pairs = zip(texts.cast(pa.binary()), spans, strict=True)
    return pa.array(
        [
            remove_from_text(text.as_py(), row_spans.values) if text.is_valid else None
            for text, row_spans in pairs
        ],
        pa.string(),
    )


def _group_windows_by_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, the offsets of each group of equal hashes, and whether each group spans documents."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    doc_ids = doc_ids[order]
    n_doc_changes = counts_to_offsets(doc_ids[1:] != doc_ids[:-1])
    return order, offsets, n_doc_changes[offsets[1:] - 1] > n_doc_changes[offsets[:-1]]


def _pack_buckets(
    bucket_keys: np.ndarray,
    n_buckets: int,
    tags: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Pack windows into one row per bucket, preserving their order so that ids and starts compress well."""
    buckets = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    list_columns = (
        to_list_array(values[order], offsets)
        for values in (tags.astype(np.int32), doc_ids, starts.astype(np.int32))
    )
    names = ["bucket", "tags", "doc_ids", "starts"]
    return pa.record_batch(
        [pa.array(buckets[order[offsets[:-1]]], pa.int64()), *list_columns], names
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(column).to_numpy() for column in bucket.columns[1:]]
