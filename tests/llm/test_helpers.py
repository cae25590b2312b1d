from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbstone.llm import words
from kerbstone.llm.skew import skew_aware_lookup, with_exclusive_prefix_sum
from kerbstone.storage.scratch import ScratchSpace, materialise
from tests.llm.corpus import folded_words, plain_words
from tests.support import NO_COALESCE_CONF, overridden, collect_sorted_rows

TEXTS = st.lists(st.text("abÑ1.😀\xa0\x1c \t\n\v\f\r", max_size=30), max_size=6)


def decode_tokens(encoded: words.Words) -> list[list[str]]:
    return [
        encoded.vocabulary.take(encoded.codes[start:end]).to_pylist()
        for start, end in pairwise(encoded.offsets)
    ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenisation_matches_reference_regex_on_sliced_array(texts):
    array = pa.array(["skipped text", *texts]).slice(1)
    assert decode_tokens(words.split_words(array)) == list(map(plain_words, texts))
    for text in map(str.encode, texts):
        assert [
            text[start:end].rstrip()
            for start, end in pairwise(words.word_byte_offsets(text))
        ] == text.split()
    assert decode_tokens(words.split_lowercase_words(array)) == list(
        map(folded_words, texts)
    )


@given(TEXTS, st.integers(1, 4), st.booleans())
@settings(database=None, deadline=None)
def test_window_hashes_match_iff_tokens_match(texts, length, pad):
    expected = [
        (text_index, start, tuple(tokens[start : start + length]))
        for text_index, tokens in enumerate(map(plain_words, texts))
        for start in range(max(len(tokens) - length + 1, pad and bool(tokens)))
    ]
    actual = words.split_words(pa.array(texts, pa.string())).windows(length, pad)
    assert list(zip(actual.texts, actual.positions, strict=True)) == [
        window[:2] for window in expected
    ]
    ngrams = [window[2] for window in expected]
    assert (
        len(set(ngrams))
        == len(set(actual.hashes))
        == len(set(zip(ngrams, actual.hashes, strict=True)))
    )


def test_chunks_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 1000)
    texts = ["", "x" * 5000, *"abcdefghij"]
    chunks = list(
        words.iter_chunks(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": texts}).slice(0, 0),
            ]
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 4


def test_skew_aware_lookup_spreads_hot_key_across_partitions(spark):
    input_df = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    lookup_df = materialise(input_df.filter("id < 3000").groupBy("key").count())
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, shuffle_join_conf | NO_COALESCE_CONF):
        result_df = skew_aware_lookup(input_df, lookup_df, ["key"], "count")
        assert collect_sorted_rows(result_df.groupBy("count").agg(F.count("*"))) == [
            (None, 2000),
            (1, 2000),
            (1000, 2000),
        ]
        assert (
            max(
                size
                for _, size in result_df.groupBy(F.spark_partition_id())
                .agg(F.count("count"))
                .collect()
            )
            < 400
        )


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    input_df = spark.range(300, numPartitions=4).select(
        (-F.col("id")).alias("place"), (F.col("id") % 7).alias("size")
    )
    with overridden(spark, NO_COALESCE_CONF), ScratchSpace(spark) as scratch:
        _, sizes, prefix_sums = zip(
            *collect_sorted_rows(
                with_exclusive_prefix_sum(
                    input_df, "before", "size", ["place"], scratch
                )
            ),
            strict=True
        )
    assert list(prefix_sums) == list(accumulate(sizes[:-1], initial=0))
