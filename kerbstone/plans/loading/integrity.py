"""Check a stored warehouse for referential integrity and uniqueness violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import total
from kerbstone.operators.aggregates import count_per_table
from kerbstone.operators.columns import melt
from kerbstone.operators.duplicates import count_duplicates
from kerbstone.operators.snapshots import union_all
from kerbstone.plans.loading.inputs import prepare_fact_batch
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target
from kerbstone.warehouse.model import DIMENSIONS, Dimension
from kerbstone.warehouse.store import Warehouse


def check_warehouse_integrity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count, per dimension, the facts without a member and the repeated or unused keys and members.

    The warehouse in `target` is checked, streamed facts included, and never written to. Without a target, a trial
    warehouse is loaded from `source`. `is_error` is false for findings that the model allows: unused keys, and
    repeated ids where no key is generated.
    """
    warehouse = Warehouse(Target(spark, target))
    if not target:
        with ScratchSpace(spark) as scratch:
            warehouse.load(prepare_fact_batch(source, warehouse.target, scratch))
    facts = warehouse.all_facts()
    return union_all(
        _count_violations(dimension, warehouse.members(dimension), facts)
        for dimension in DIMENSIONS
    )


def _count_violations(
    dimension: Dimension, members: DataFrame, facts: DataFrame
) -> DataFrame:
    counts_per_key = count_per_table(
        {"n_facts": facts, "n_members": members}, [dimension.referred_to_by]
    )
    key_violations = counts_per_key.agg(
        total(F.when(F.col("n_members") == 0, F.col("n_facts"))).alias(
            "facts without a member"
        ),
        F.count_if(F.col("n_members") > 1).alias("repeated keys"),
        F.count_if(F.col("n_facts") == 0).alias("unused keys"),
    )
    member_violations = count_duplicates(members, dimension.attributes)
    findings = melt(
        key_violations, [], {name: name for name in key_violations.columns}
    ).union(melt(member_violations, [], {"repeated members": "n_duplicates"}))
    allowed_findings = (
        ["unused keys"] if dimension.key else ["unused keys", "repeated keys"]
    )
    return findings.select(
        F.lit(dimension.name).alias("dimension"),
        F.col("column_name").alias("finding"),
        F.col("value").alias("n_violations"),
        (~F.col("column_name").isin(allowed_findings)).alias("is_error"),
    )
