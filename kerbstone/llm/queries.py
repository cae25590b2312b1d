"""Queries that run each corpus operator with its production settings on a full table from a source folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.errors import ConfigurationError
from kerbstone.llm.decontamination import find_leaks, flag_contaminated
from kerbstone.llm.documents import count_words, normalise_whitespace
from kerbstone.llm.exact_dedup import find_exact_duplicates
from kerbstone.llm.language_id import predict_language, train_language_model
from kerbstone.llm.licence_scan import scan_licences
from kerbstone.llm.line_dedup import strip_boilerplate
from kerbstone.llm.mixing import plan_mix, round_robin_weights
from kerbstone.llm.near_dedup import find_near_duplicates
from kerbstone.llm.substring_dedup import remove_repeated_passages
from kerbstone.llm.token_counts import count_tokens, load_tokenizer
from kerbstone.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from kerbstone.sources.tables import read_table
from kerbstone.storage.target import Target

N_FOLDS = 5
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and identify each group's canonical document."""
    return find_exact_duplicates(_read_documents(spark, source)).withColumnRenamed(
        "digest", "text_sha256"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are excluded from training and flagged `held_out`."""
    docs = _read_documents(spark, source, "lang")
    prediction = predict_language(train_language_model(docs.filter(~_is_held_out())))
    predictions = docs.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def document_token_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the context window.

    Runs with the same `target` share a cache. `tokenizer` is the path to a vocabulary file, and defaults to the
    SentencePiece model in TOKENIZER_DIR.
    """
    if not tokenizer and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR")
    vocabulary = load_tokenizer(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    counts = count_tokens(
        _read_documents(spark, source),
        vocabulary,
        Target(spark, target).table("token_counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    return plan_mix(
        _read_documents(spark, source, "source"), round_robin_weights(SOURCE_WEIGHTS)
    ).shares()


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, source)).withColumn(
        "kept", normalise_whitespace(F.col("text"))
    )
    return deduplicated.select(
        "doc_id",
        (count_words(F.col("kept")) + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_free_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with boilerplate lines removed, using the `source` column as the site."""
    docs = _read_documents(spark, source, "source").select("doc_id", "source", "text")
    return strip_boilerplate(docs, "source", count_as="n_lines_removed")


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences detected in each document and their most restrictive terms."""
    return scan_licences(_read_documents(spark, source))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs = _read_documents(spark, source)
    return flag_contaminated(
        docs,
        find_leaks(docs, read_table(spark, source, "benchmark", ["item_id", "text"])),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the id of its canonical document."""
    return find_near_duplicates(_read_documents(spark, source)).drop("key")


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under `archives` in a new target, then read back each page's capture."""
    archive_dir = Target(spark, target).folder("archives").path
    write_archives(
        read_table(spark, source, "pages", ["page_id", "url", "html"]), archive_dir
    )
    return resolve_revisits(
        assemble_captures(read_records(spark, archive_dir, with_payload=False))
    ).drop("url")


def _read_documents(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, source, "documents", ["doc_id", "text", *extra_columns])


def _is_held_out() -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(True)
    )
