import pytest
from pyspark.sql import functions as F

from kerbstone.llm.documents import document_key
from kerbstone.llm.substring_dedup import remove_repeated_passages
from kerbstone.llm.suffix_trees import partition_by_prefix
from kerbstone.storage.scratch import ScratchSpace
from tests.llm.corpus import documents, plain_words, generate_text
from tests.support import assert_same_rows, overridden, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    min_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_ids |= dict.fromkeys(get_ngrams(plain_words(text)), doc_id)
    results = []
    for doc_id, text in rows:
        words = plain_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize(
    ("length", "n_kinds", "group_size", "rows_per_chunk"),
    [(13, 2, 100_000, 10_000), (5, 4, 60, 1), (1, 400, 8, 5)],
)
def test_dedup_matches_brute_force_regardless_of_group_size(
    spark, length, n_kinds, group_size, rows_per_chunk
):
    shared_passage = generate_text(0, 15)
    rows = [
        (i - 5, f"{generate_text(i, 40, n_kinds)} {shared_passage} {i % 7}")
        for i in range(1, 40)
    ]
    rows += [
        (50, None),
        (51, ""),
        (None, rows[0][1]),
        rows[3],
        (2, "ñ " * 40),
        (60, "ñ\t" * 500),
        (61, "x\xa0y " * 12),
    ]
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_chunk)}
    ):
        result = remove_repeated_passages(
            documents(spark, rows), length, group_size, bytes_per_bucket=500
        )
    actual = [
        (doc_id, plain_words(text), n_removed)
        for doc_id, text, _, n_removed in collect_sorted_rows(result)
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, length))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f g h"),
        (3, "x\n\ny a b\tc d e z  f g h"),
        (4, " a b x a b x "),
    ]
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, rows), 3))[
        2:
    ] == [
        (3, "x\n\ny z  ", [{"start": 2, "end": 7}, {"start": 8, "end": 11}], 8),
        (4, " a b x a b x ", [], 0),
    ]


def test_extends_prefixes_only_for_oversized_partitions(spark):
    texts = [
        "rare a b c",
        "rare x y z",
        *(f"the a {n} c" for n in range(3)),
        "the b b c",
    ]
    texts += [*(f"of the a {n}" for n in range(4)), *["a a a a"] * 4]
    offset_cols = F.lit(0).alias("start"), F.lit([0]).alias("open_shifts")
    passages = documents(spark, enumerate(texts)).select(
        document_key(), F.col("text").alias("words"), *offset_cols
    )
    with ScratchSpace(spark) as scratch:
        suffixes = partition_by_prefix(passages, 4, 3, scratch)
        partitioned = suffixes.filter("prefix IS NOT NULL")
        oversized = suffixes.filter("prefix IS NULL")
        partitions = collect_sorted_rows(
            partitioned.groupBy("prefix")
            .agg(F.sort_array(F.collect_list("suffix")))
            .drop("prefix")
        )
        assert [members for (members,) in partitions if len(members) > 1] == [
            texts[:2],
            texts[2:5],
        ]
        assert (
            len(partitions) == 7
            and collect_sorted_rows(oversized.select("suffix")) == [("a a a a",)] * 4
        )
