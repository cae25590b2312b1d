"""Build point-in-time facts with each terrace's state as of the licence decision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.joins import unmatched
from kerbstone.operators.tiling import plan_salt_grids, tiled_join
from kerbstone.plans.cleaning.datasets import quarantine_licences
from kerbstone.registers import licences, terraces
from kerbstone.session import run_concurrently
from kerbstone.sources.tables import read_tables
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

_JOIN_KEYS = ("id_local", "as_of_month")
_MEASURES = ("superficie_es", "mesas_es", "sillas_es")


def load_facts_as_of_decision(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot: str = "licences_next",
    first_month: int = terraces.FIRST_MONTH,
) -> DataFrame:
    """Join each deduplicated licence to its premises' terraces in the latest snapshot as of its decision month.

    A terrace missing from that snapshot is treated as closed, even if it appears in earlier ones. A licence with no
    date, premises, applicable snapshot or matching terrace yields one row with null terrace columns. The result is
    stored as `facts_as_of_decision`, and licences with an unparseable date are quarantined.

    The as-of month is first looked up in the small set of snapshot months, which turns a range join into an equi-join.
    """
    initial, later, raw_licences = read_tables(
        spark, source, "terraces", "terrace_snapshots", snapshot
    ).values()
    terrace_snapshots = terraces.union_snapshots(initial, first_month, later)
    output = Target(spark, target)
    monthly_state = terraces.get_monthly_state(terrace_snapshots).withColumnRenamed(
        "snapshot_month", "as_of_month"
    )
    with ScratchSpace(spark) as scratch:
        licence_df, terrace_df, _ = run_concurrently(
            spark,
            lambda: scratch.keep(
                _with_snapshot_month(licences.prepare(raw_licences), terrace_snapshots)
            ),
            lambda: scratch.keep(
                monthly_state.dropna(subset="id_local").select(
                    *_JOIN_KEYS, "id_terraza", *_MEASURES
                )
            ),
            lambda: quarantine_licences(raw_licences.distinct(), output, snapshot),
        )
        joined = tiled_join(
            licence_df,
            terrace_df,
            _JOIN_KEYS,
            plan_salt_grids(licence_df, terrace_df, _JOIN_KEYS, scratch),
        )
        facts = joined.unionByName(
            unmatched(licence_df, terrace_df, _JOIN_KEYS), allowMissingColumns=True
        )
        columns = (
            "licence_row_no",
            "id_terraza",
            "id_local",
            "fecha",
            "as_of_month",
            *_MEASURES,
        )
        return output.table("facts_as_of_decision").store(facts.select(*columns))


def _with_snapshot_month(
    licence_df: DataFrame, terrace_snapshots: DataFrame
) -> DataFrame:
    decision_month = F.year("fecha_dec_lic") * 100 + F.month("fecha_dec_lic")
    with_calendar = licence_df.withColumn(
        "calendar", terrace_snapshots.agg(F.collect_set("snapshot_month")).scalar()
    )
    return with_calendar.select(
        F.col("row_no").alias("licence_row_no"),
        "id_local",
        F.col("fecha_dec_lic").alias("fecha"),
        F.array_max(F.filter("calendar", lambda month: month <= decision_month)).alias(
            "as_of_month"
        ),
    )
