import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from kerbstone.errors import ConfigurationError
from kerbstone.llm.token_counts import count_tokens, load_tokenizer
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

TEXTS = [
    None,
    "",
    "  two  spaces\n",
    "<s></s><|endoftext|>",
    "ñ😀\x00",
    "same",
    "same",
    generate_text(1, 20_000),
]
ROWS = [*enumerate(TEXTS), (5, "same"), (5, "other"), (None, "no id")]


def vocabulary(file_name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


def test_counts_match_tokenizer_libraries_and_are_cached_per_tokenizer(spark, target):
    sentencepiece_path = vocabulary("piece_bpe_32k.model")
    byte_bpe_path = vocabulary("byte_bpe_50k.json")
    byte_bpe_tokenizer = tokenizers.Tokenizer.from_file(byte_bpe_path)
    encoders = {
        sentencepiece_path: sentencepiece.SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode,
        byte_bpe_path: lambda text: byte_bpe_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
    }
    cache = target.table("counts")
    for path, encode in encoders.items():
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")), False)
            for doc_id, text in ROWS
        ]
        assert_same_rows(
            collect_sorted_rows(
                count_tokens(documents(spark, ROWS), load_tokenizer(path), cache)
            ),
            expected,
        )
    assert cache.read().count() == 2 * len({text or "" for _, text in ROWS})


def test_reuses_cached_counts_and_appends_only_cache_misses(spark, target):
    tokenizer = load_tokenizer(vocabulary("piece_bpe_32k.model"))
    cache = target.table("counts")
    count_tokens(documents(spark, [(1, "old")]), tokenizer, cache)
    cache.replace(cache.read().withColumn("n_tokens", F.lit(77).cast("bigint")))
    result = count_tokens(
        documents(spark, [(2, " old "), (3, "new")]), tokenizer, cache, normalise=F.trim
    )
    assert collect_sorted_rows(result) == [(2, 3, 77, True), (3, 3, 1, False)]
    assert cache.read().count() == 2


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ConfigurationError):
        load_tokenizer("vocabulary.txt")
