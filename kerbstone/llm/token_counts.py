"""Token counts cached by content digest, so that no text is encoded twice by the same tokenizer."""

import hashlib
from collections.abc import Callable, Iterator
from importlib import import_module
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.errors import ConfigurationError
from kerbstone.llm.documents import text_or_empty, workspace
from kerbstone.llm.skew import skew_aware_lookup
from kerbstone.llm.words import iter_chunks
from kerbstone.operators.joins import null_safe_join
from kerbstone.session import create_small_dataframe
from kerbstone.storage.scratch import materialise
from kerbstone.storage.table import Table

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}
_COUNTS_SCHEMA = "digest binary, n_tokens bigint"


class Tokenizer(NamedTuple):
    """The contents of a vocabulary file and the name of the library that loads it."""

    library: str
    vocabulary: bytes

    @property
    def version(self) -> str:
        """A digest of everything that affects token counts: the library, its version and the vocabulary."""
        library_version = f"{self.library} {import_module(self.library).__version__}\n"
        return hashlib.sha256(library_version.encode() + self.vocabulary).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, without added special tokens, truncation or padding."""
        library = import_module(self.library)
        if self.library == "sentencepiece":
            processor = library.SentencePieceProcessor(model_proto=self.vocabulary)
            return lambda text: len(processor.encode(text))
        encoder = library.Tokenizer.from_buffer(self.vocabulary)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda text: len(encoder.encode(text, add_special_tokens=False))


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a SentencePiece `.model` or a `tokenizers` `.json` file. The file only needs to exist on the driver."""
    path = Path(path)
    if path.suffix not in _LIBRARY_BY_EXTENSION:
        raise ConfigurationError(
            f"{path.name} is not a tokenizer file; expected {' or '.join(_LIBRARY_BY_EXTENSION)}"
        )
    return Tokenizer(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: Table,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, the `n_bytes` and `n_tokens` of the normalised text, and `was_cached` for each input row.

    Text is converted to valid UTF-8, with null treated as empty, and then passed to `normalise`. The result is both
    hashed and encoded, so caching cannot change a count. Distinct texts missing from `cache` for this tokenizer
    are encoded and their counts appended in one commit; a failed run leaves the cache unchanged.
    """
    normalised = docs.select("doc_id", normalise(text_or_empty()).alias("text"))
    normalised = normalised.withColumn("digest", F.unhex(F.sha2("text", 256)))
    with workspace(docs.sparkSession) as scratch:
        doc_digests = scratch.keep(
            normalised.select(
                "doc_id",
                F.octet_length("text").cast("bigint").alias("n_bytes"),
                "digest",
            )
        )
        distinct_digests = doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
        )
        cache_lookup = scratch.keep(
            distinct_digests.join(
                _read_cached_counts(cache, tokenizer), "digest", "left"
            )
        )
        counts, misses = cache_lookup.dropna(subset="n_tokens"), cache_lookup.filter(
            F.isnull("n_tokens")
        ).drop("n_tokens")
        counts = counts.withColumn("was_cached", F.lit(True))

        misses, n_misses = scratch.keep_counted(misses)
        if n_misses:
            # Join on one representative document per digest, so duplicate texts do not skew the join.
            texts = null_safe_join(
                normalised,
                misses.select("doc_id", "digest"),
                ["doc_id", "digest"],
                "left_semi",
            )
            new_counts = scratch.keep(
                _compute_token_counts(texts, tokenizer).distinct()
            )
            cache.append(new_counts.withColumn("tokenizer", F.lit(tokenizer.version)))
            cache.compact()
            counts = counts.unionByName(
                misses.join(new_counts, "digest").withColumn("was_cached", F.lit(False))
            )
        doc_counts = skew_aware_lookup(
            doc_digests, scratch.keep(counts.drop("doc_id")), ["digest"], "n_rows"
        )
        return materialise(
            doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")
        )


def _read_cached_counts(cache: Table, tokenizer: Tokenizer) -> DataFrame:
    if not cache.exists():
        return create_small_dataframe(cache.spark, [], _COUNTS_SCHEMA)
    return (
        cache.read().filter(F.col("tokenizer") == tokenizer.version).drop("tokenizer")
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = tokenizer.counter()
        for chunk in iter_chunks(batches):
            n_tokens = pa.array(map(count, chunk["text"].to_pylist()), pa.int64())
            yield pa.record_batch({"digest": chunk["digest"], "n_tokens": n_tokens})

    return texts.select("digest", "text").mapInArrow(encode, _COUNTS_SCHEMA)
