import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import near_dedup
from kerbstone.llm.near_dedup import SimilarityConfig, find_near_duplicates
from kerbstone.llm.probminhash import (
    compute_signatures,
    probability_jaccard,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from tests.brute_force import groups
from tests.llm.corpus import documents, folded_words, generate_text
from tests.support import collect_sorted_rows

TEXT = st.lists(st.sampled_from("abc"), min_size=1, max_size=30).map(" ".join)


def reference_similarity(text_a: str, text_b: str, shingle_size: int) -> float:
    x, y = (
        Counter(
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        )
        for words in map(folded_words, (text_a, text_b))
    )
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}".replace(".", "")
    return " ".join(words)


@given(TEXT, TEXT)
@settings(database=None, deadline=None, max_examples=300)
def test_similarity_matches_reference_and_respects_upper_bound(text_a, text_b):
    shingles = build_weighted_shingles(pa.array([text_a, text_b]), 2)
    expected = reference_similarity(text_a, text_b, 2)
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert (
        similarity_upper_bounds(
            shingles, 0, np.array([1]), np.zeros(len(shingles.hashes))
        )[0]
        >= expected - 1e-12
    )


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b c c d"),
        (generate_text(1, 400, 90), generate_text(2, 150, 90)),
        ("a", "a a"),
        ("a", "b"),
    ],
)
def test_signature_match_rate_approximates_probability_jaccard(texts):
    signature_a, signature_b = compute_signatures(
        build_weighted_shingles(pa.array(texts), 1), 4096
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        reference_similarity(*texts, 1), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single = compute_signatures(
        build_weighted_shingles(pa.array([generate_text(1, 30)]), 5), 126
    )
    batched = compute_signatures(
        build_weighted_shingles(
            pa.array([generate_text(2, 60_000), "", generate_text(1, 30)]), 5
        ),
        126,
    )
    assert (single[0] == batched[2]).all()


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(3)
    texts = [generate_text(seed, 60) for seed in range(3)]
    for _ in range(60):
        texts.append(apply_random_edits(rng.choice(texts), rng.choice([1, 1, 2]), rng))
    rng.shuffle(texts)
    pairs = combinations(range(len(texts)), 2)
    clusters = groups(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if reference_similarity(texts[a], texts[b], 5) >= 0.8
        ],
    )
    assert 5 < len(set(clusters.values())) < 40

    result = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(band_size=4), block_bytes
    )
    expected = [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]
    assert collect_sorted_rows(result.drop("key")) == expected


def test_clusters_edge_case_rows_and_large_near_duplicate_group_in_one_pass(
    spark, monkeypatch
):
    passes = []
    original_links = near_dedup._CandidateVerifier._links
    monkeypatch.setattr(
        near_dedup._CandidateVerifier,
        "_links",
        lambda *args: passes.append(1) or original_links(*args),
    )
    long_text = generate_text(1, 40_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        (None, "two, words."),
        (5, "two"),
        (5, "two"),
        (5, long_text),
    ]
    near_duplicates = [(100 + i, f"{generate_text(2, 200)} {i}") for i in range(300)]
    docs = documents(spark, [*edge_cases, (6, f"so {long_text}"), *near_duplicates])
    actual = collect_sorted_rows(
        find_near_duplicates(docs, block_bytes=50_000).drop("key")
    )
    assert actual[:9] == [
        (None, 4, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        *[(5, 5, 2, True)] * 3,
        (6, 5, 2, False),
    ]
    assert {row[1:3] for row in actual[9:]} == {(100, 300)} and len(passes) == 1
