import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import decontamination
from kerbstone.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from kerbstone.llm.string_tiling import find_greedy_tiles
from tests.llm.corpus import documents, folded_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

SEQUENCES = st.lists(st.sampled_from(["a", "a", "b", "b", "c", None]), max_size=25)


def reference_greedy_tiling(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_length(p: int, t: int) -> int:
        return (
            1 + match_length(p + 1, t + 1)
            if pattern[p] is not None and pattern[p] == text[t]
            else 0
        )

    while True:
        neg_length, p, t = min(
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        )
        if -neg_length < min_length:
            return tiles
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        tiles.append((p, t, -neg_length))


def make_items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
@settings(database=None, deadline=None, max_examples=500)
def test_greedy_tiling_matches_reference(pattern, text, min_length):
    assert find_greedy_tiles(pattern, text, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


def test_flags_reordered_and_reformatted_passages_but_not_fragments(spark):
    first, second, third = (generate_text(seed, 10) for seed in range(3))
    item = f"{first} {second} {third}"
    rows = [
        (1, f"{generate_text(7, 40_000)} {item.upper().replace(' ', ', ')}"),
        (2, f"{third} and {first} or {second}"),
        (3, f"{first} {first} {first}"),
        (3, item),
        (None, item),
        (None, item),
        (4, None),
    ]
    docs = documents(spark, rows)
    items = make_items(spark, [(9, item), (8, f"{item}!"), (None, None), (7, "and")])
    leaks = find_leaks(docs, items)
    flagged_df = flag_contaminated(docs, leaks)
    hit = (True, 1, 8, 1.0)
    miss = (False, 0, None, None)
    expected = [
        (None, *hit),
        (None, *hit),
        (1, *hit),
        (2, *hit),
        (3, *miss),
        (3, *hit),
        (4, *miss),
    ]
    assert collect_sorted_rows(flagged_df.drop("tiles")) == expected
    assert list(map(tuple, flagged_df.filter("doc_id = 2").first().tiles)) == [
        (0, 11, 10),
        (10, 22, 10),
        (20, 0, 10),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, leaks)) == collect_sorted_rows(
        documents(spark, [rows[2], rows[-1]])
    )


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_leaks_match_brute_force_with_shared_template_and_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    template = "which of these is right"
    items = [(i, f"{template} {generate_text(i, i, 4)}") for i in range(3, 20)]
    rows = [
        (i, f"{generate_text(-i * 99, 12, 4)} {template * (i % 2)}")
        for i in range(1, 25)
    ]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            n_covered = sum(
                length
                for *_, length in reference_greedy_tiling(
                    folded_words(item), folded_words(text), 3
                )
            )
            expected.append((doc_id, item_id, n_covered / len(folded_words(item))))
    leaks = find_leaks(documents(spark, rows), make_items(spark, items), min_tile=3)
    assert_same_rows(
        collect_sorted_rows(leaks.select("key.doc_id", "item_id", "coverage")),
        [x for x in expected if x[2] >= 0.5],
    )
