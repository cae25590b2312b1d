import re

import pytest
from pyspark.sql import functions as F

from kerbstone.llm.exact_dedup import (
    aggregate_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import documents, get_executed_plan
from tests.support import collect_sorted_rows

ROWS = [
    (5, "a b"),
    (4, "ab"),
    (3, "a\vb"),
    (None, "a\nb"),
    (6, None),
    (7, ""),
    (8, "ba"),
    (8, "ba"),
    (8, "a\xa0b"),
]


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_keeps_longest_then_earliest_duplicate_regardless_of_hash_collisions(
    spark, digest
):
    result_df = find_exact_duplicates(documents(spark, ROWS), digest=digest, n_salts=2)
    assert collect_sorted_rows(result_df.drop("digest")) == [
        (None, 3, 4, False),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 3, 4, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_aggregates_duplicates_map_side_then_per_salt_then_globally(spark):
    input_df = spark.range(9).select(
        F.col("id").alias("rank"),
        *(F.hex("id").alias(n) for n in ("digest", "content"))
    )
    plan = re.sub(r"#\d+L?", "", get_executed_plan(aggregate_duplicates(input_df, 4)))
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [
        "digest, content",
        "digest, salt, content",
    ]
    assert plan.count("partial_min") == 2
