import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kerbstone.llm.mixing import named_weights, plan_mix, round_robin_weights
from tests.llm.corpus import documents
from tests.support import NO_COALESCE_CONF, overridden, collect_sorted_rows

# Sorted by code point, these sources get weights 3, 1, 2 and 3.
SOURCES = {"B": 20, "a": 300, "é": 200, None: 280}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, n_docs in SOURCES.items() for _ in range(n_docs)]
    rows = [
        (doc_id, "word " * (5 if doc_id % 2 else 15), source)
        for doc_id, source in enumerate(sources)
    ]
    random.Random(1).shuffle(rows)
    return documents(spark, rows, "source string")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, round_robin_weights([3, 1, 2]))


def test_redistributes_unused_budget_of_exhausted_source(mix):
    shares = mix.shares().collect()
    targets = {"B": 400, "a": 11_600 / 6 + 200 / 3, "é": 4000, None: 5600}
    assert {row.source: row.target for row in shares} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in shares if row.source == source) - target) <= 15
        )
    assert len(shares) == 800 and {row.taken / row.size for row in shares} == {0, 1, 2}


def test_draws_are_ordered_by_finish_time_and_fill_the_budget(mix):
    draws = mix.draws.orderBy("mix_offset").collect()
    targets = {row.source: row.target for row in mix.sources.collect()}
    cumulative_sizes = Counter()
    for draw in draws:
        cumulative_sizes[draw.source] += draw.size
        assert draw.finish_time == pytest.approx(
            cumulative_sizes[draw.source] / targets[draw.source]
        )
    assert [draw.finish_time for draw in draws] == sorted(
        draw.finish_time for draw in draws
    )
    assert [draw.mix_offset for draw in draws] == list(
        accumulate((draw.size for draw in draws[:-1]), initial=0)
    )
    assert abs(cumulative_sizes.total() - 12_000) <= 8
    draw_order = [(draw.epoch, draw.key.doc_id) for draw in draws if draw.source == "B"]
    assert (
        draw_order != sorted(draw_order)
        and [epoch for epoch, _ in draw_order] == [1] * 20 + [2] * 20
    )


def test_mix_is_deterministic_regardless_of_partitioning(spark, docs, mix):
    with overridden(spark, NO_COALESCE_CONF):
        repartitioned_mix = plan_mix(
            docs.repartition(5), round_robin_weights([3, 1, 2])
        )
    assert repartitioned_mix.documents(docs).collect() == mix.documents(docs).collect()


def test_handles_edge_case_rows_with_named_weights_and_custom_sizes(spark):
    rows = [
        (1, "x", "a", 4),
        (1, "x", "a", 4),
        (None, None, None, 2),
        (2, "x", "a", None),
        (3, "x", "unnamed", 90),
    ]
    docs = documents(spark, rows, "source string, epoch bigint")
    mix = plan_mix(docs, named_weights({"a": 1, None: 1}), size=F.col("epoch"))
    assert collect_sorted_rows(mix.shares().drop("source")) == [
        (None, 2, 2, 4.0, 4),
        (1, 4, 8, 16.0, 8),
        (1, 4, 8, 16.0, 8),
        (2, 0, 8, 16.0, 0),
        (3, 90, 90, 0.0, 0),
    ]
    sampled = mix.documents(docs)
    assert sampled.columns == [*docs.columns, "mix_offset"]
    assert collect_sorted_rows(sampled.select("doc_id", "epoch")) == [
        (None, 1),
        (None, 2),
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
    ]
