"""Change detection between snapshots. Each snapshot is deduplicated by key, keeping the first row in file order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.functions.dates import parse_date
from kerbstone.functions.numbers import parse_number
from kerbstone.functions.text import clean, matching_condition_names
from kerbstone.operators.columns import transform_columns
from kerbstone.operators.snapshots import align_snapshots, build_version_history
from kerbstone.registers import licences, sites, terraces
from kerbstone.sources.tables import read_tables
from kerbstone.storage.table import Table
from kerbstone.storage.target import Target

_LICENCE_TEXT_COLUMNS = ("rotulo", "desc_tipo_licencia", licences.STATUS_COLUMN)
_LICENCE_VALUE_COLUMNS = (*_LICENCE_TEXT_COLUMNS, "fecha_dec_lic")


def upsert_current_licences(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the later snapshot into the current licences table, initialising it from the first snapshot if needed.

    `outcome` records the merge result for each licence: 'inserted', 'updated', 'unchanged', or 'retained' if it
    is missing from the later snapshot.
    """
    initial_df, later_df = read_tables(spark, source, *licences.SNAPSHOTS).values()
    table = Target(spark, target).table("current_licences")
    if not table.exists():
        merge_licences(initial_df, table)
    merge_licences(later_df, table)
    return table.read()


def merge_licences(snapshot_df: DataFrame, table: Table) -> None:
    """Upsert a raw snapshot into the current licences table atomically, so readers never see a partial update."""
    valid_df = licences.filter_complete_keys(
        snapshot_df.select("row_no", *licences.BUSINESS_KEY, *_LICENCE_VALUE_COLUMNS)
    )
    incoming_df = transform_columns(valid_df, _LICENCE_TEXT_COLUMNS, clean).withColumn(
        "fecha_dec_lic", parse_date("fecha_dec_lic")
    )
    existing_df = (
        table.read().drop("outcome").withColumn("row_no", F.lit(0))
        if table.exists()
        else incoming_df.limit(0)
    )
    matched_outcome = F.when(F.col("old") == F.col("new"), "unchanged").otherwise(
        "updated"
    )
    merged_df = align_snapshots(
        existing_df,
        incoming_df,
        licences.BUSINESS_KEY,
        _LICENCE_VALUE_COLUMNS,
        ["row_no"],
    ).withColumns(
        {
            "current": F.coalesce("new", "old"),
            "outcome": _choose_by_presence("retained", "inserted", matched_outcome),
        }
    )
    table.replace(merged_df.select(*licences.BUSINESS_KEY, "current.*", "outcome"))


def premises_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the premises that were added, removed or changed, with the site columns that changed.

    Coordinates are compared as numbers and other columns as cleaned text, so formatting differences are ignored.
    """
    string_columns = [F.col(name).cast("string") for name in sites.COLUMNS]
    old_df, new_df = (
        raw_df.dropna(subset="id_local").select("row_no", "id_local", *string_columns)
        for raw_df in read_tables(spark, source, "premises", "premises_next").values()
    )

    def has_changed(name: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        normalise = parse_number if name in sites.COORDINATE_COLUMNS else clean
        # Skip parsing in the common case where the raw values are equal.
        return ~old_value.eqNullSafe(new_value) & ~normalise(old_value).eqNullSafe(
            normalise(new_value)
        )

    changed_columns = matching_condition_names(
        {name: has_changed(name) for name in sites.COLUMNS}
    )
    changes_df = align_snapshots(
        old_df, new_df, ["id_local"], list(sites.COLUMNS), ["row_no"]
    ).select(
        "id_local",
        _choose_by_presence("removed", "added", "changed").alias("change_type"),
        _choose_by_presence(F.array(), F.array(), changed_columns).alias(
            "changed_columns"
        ),
    )
    return changes_df.filter(
        (F.col("change_type") != "changed") | (F.size("changed_columns") > 0)
    )


def licence_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count licence status transitions, including added and removed licences.

    `presence` indicates which snapshots contain the licence, and `share_of_old` is a transition's share of all
    licences with the same old status.
    """
    old_df, new_df = (
        licences.filter_complete_keys(
            raw_df.select(
                "row_no", *licences.BUSINESS_KEY, licences.status().alias("status")
            )
        )
        for raw_df in read_tables(spark, source, *licences.SNAPSHOTS).values()
    )
    transitions = align_snapshots(
        old_df, new_df, licences.BUSINESS_KEY, ["status"], ["row_no"]
    ).groupBy(
        _choose_by_presence("old_only", "new_only", "both").alias("presence"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
    )
    share = F.col("n_licences") / F.sum("n_licences").over(
        Window.partitionBy("old_status")
    )
    return transitions.agg(F.count("*").alias("n_licences")).withColumn(
        "share_of_old", share
    )


def terrace_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_month: int = terraces.FIRST_MONTH,
) -> DataFrame:
    """Store an SCD Type 2 terrace dimension: one row per run of consecutive snapshots in which a terrace is unchanged.

    A version is closed when the premises, status, area, tables or chairs change, or a snapshot omits the terrace.
    `valid_to` is the first snapshot month in which the version is no longer valid, or null for a current version.
    """
    initial_df, later_df = read_tables(
        spark, source, "terraces", "terrace_snapshots"
    ).values()
    snapshots_df = terraces.union_snapshots(initial_df, first_month, later_df)
    history_df = build_version_history(
        terraces.get_monthly_state(snapshots_df),
        "id_terraza",
        "snapshot_month",
        calendar=snapshots_df,
    )
    return Target(spark, target).table("terrace_history").store(history_df)


def _choose_by_presence(
    old_only: Column | str, new_only: Column | str, both: Column | str
) -> Column:
    return (
        F.when(F.col("new").isNull(), old_only)
        .when(F.col("old").isNull(), new_only)
        .otherwise(both)
    )
