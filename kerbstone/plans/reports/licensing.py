"""Reports that combine terraces with their licences. Licences are aggregated per premises before any join."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.functions.dates import month_index, parse_date
from kerbstone.functions.numbers import descending_sort_key, positive_or_null, total
from kerbstone.functions.text import clean
from kerbstone.operators.aggregates import rollup_distinct, rollup_grain
from kerbstone.operators.columns import transform_columns, evaluate_once
from kerbstone.operators.duplicates import first_by
from kerbstone.operators.joins import attach, null_safe_join
from kerbstone.operators.tiling import plan_salt_grids, tiled_join
from kerbstone.plans.loading.inputs import read_batch
from kerbstone.registers import licences, pairs, terraces
from kerbstone.session import map_concurrently
from kerbstone.sources.tables import read_table, read_tables
from kerbstone.storage.scratch import materialise

TRAILING_MONTHS = 12


def warehouse_licence_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count facts, terraces and licence references by district, neighbourhood and decision year, with subtotals.

    `grain` is the number of these dimensions a row is grouped by. Fact rows are never materialised: terraces are
    joined to their premises' decision years, and licence references to their premises' neighbourhoods.
    """
    batch = read_batch(spark, source)
    geo_columns = ("desc_distrito", "desc_barrio")
    join_inputs = (
        batch.terraces.groupBy(*pairs.JOIN_KEY, *geo_columns, "id_terraza").agg(
            F.count("*").alias("n_rows")
        ),
        batch.licences.select(
            *pairs.JOIN_KEY, F.year("fecha").alias("anio"), "ref_licencia"
        ),
    )
    terraces_df, licences_df = map_concurrently(spark, materialise, join_inputs)
    # Only keys that are skewed in the raw registers can still be skewed here, so recount just those.
    skewed_inputs = (
        batch.grids().joined_to(df, pairs.JOIN_KEY, "left_semi")
        for df in (terraces_df, licences_df)
    )
    salt_grids = plan_salt_grids(*skewed_inputs, pairs.JOIN_KEY)

    by_terrace_df = tiled_join(
        _with_shared_ids(terraces_df),
        _count_licences_per_year(licences_df),
        pairs.JOIN_KEY,
        salt_grids,
    )
    by_licence_df = tiled_join(
        terraces_df.select(*pairs.JOIN_KEY, *geo_columns).distinct(),
        licences_df,
        pairs.JOIN_KEY,
        salt_grids,
    )

    levels = (*geo_columns, "anio")
    grain = rollup_grain(levels).alias("grain")
    n_facts = F.sum(F.col("n_rows") * F.col("n_licences")).alias("n_facts")
    # Subtotals use only the `all_years` rows, so a unique id appears once per group and needs no distinct count.
    n_terraces = (F.count_if("is_sole") + F.count_distinct("shared_id")).alias(
        "n_terraces"
    )
    matches_grain = F.col("all_years") == (F.col("grain") < len(levels))
    report_df = null_safe_join(
        by_terrace_df.rollup("all_years", *levels)
        .agg(grain, n_facts, n_terraces)
        .filter(matches_grain),
        rollup_distinct(by_licence_df, levels, "ref_licencia", "n_references"),
        ["grain", *levels],
    )
    return report_df.select("grain", *levels, "n_facts", "n_terraces", "n_references")


def _with_shared_ids(terraces_df: DataFrame) -> DataFrame:
    """Copy duplicated terrace ids to `shared_id` and flag unique ids with `is_sole`. Null ids count as neither."""
    duplicate_ids_df = (
        terraces_df.groupBy("id_terraza")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    # Materialise the ids so that Spark picks the join strategy from their actual size.
    shared_ids_df = materialise(duplicate_ids_df).withColumn(
        "shared_id", F.col("id_terraza")
    )
    joined_df = attach(terraces_df, shared_ids_df, ["id_terraza"])
    return joined_df.withColumn(
        "is_sole", F.isnotnull("id_terraza") & F.isnull("shared_id")
    )


def _count_licences_per_year(licences_df: DataFrame) -> DataFrame:
    """Count licences per premises and decision year, with a subtotal row per premises flagged `all_years`."""
    yearly_key = (*pairs.JOIN_KEY, "anio")
    return licences_df.groupingSets([yearly_key, pairs.JOIN_KEY], *yearly_key).agg(
        (F.grouping("anio") == 1).alias("all_years"), F.count("*").alias("n_licences")
    )


def licensed_capacity_by_neighbourhood(spark: SparkSession, source: str) -> DataFrame:
    """Sum area, tables and chairs of deduplicated terraces per neighbourhood, with and without a granted licence."""
    raw_terraces_df, raw_licences_df = read_tables(
        spark, source, "terraces", "licences"
    ).values()
    granted_df = (
        raw_licences_df.filter(licences.status() == licences.GRANTED)
        .select("id_local")
        .dropna()
        .distinct()
    )
    deduped_df = terraces.deduplicate(raw_terraces_df)
    return (
        attach(
            deduped_df, granted_df.withColumn("granted", F.lit(True)), pairs.JOIN_KEY
        )
        .groupBy(
            clean("desc_barrio_local").alias("desc_barrio"),
            F.col("granted").isNotNull().alias("licensed"),
        )
        .agg(
            F.count("*").alias("n_terraces"),
            total(terraces.known_area()).alias("superficie_es"),
            total(positive_or_null("mesas_es")).alias("mesas"),
            total(positive_or_null("sillas_es")).alias("sillas"),
        )
    )


def monthly_licence_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Count decisions and refusals per licence type and month, with a rolling total over twelve calendar months.

    Licences are deduplicated first, and undecided licences are excluded.
    """
    licences_df = licences.prepare(read_table(spark, source, "licences"))
    monthly_df = (
        licences_df.filter(F.col("fecha_dec_lic") != licences.UNDECIDED_DATE)
        .withColumn("desc_tipo_licencia", clean("desc_tipo_licencia"))
        .groupBy(
            "desc_tipo_licencia", F.trunc("fecha_dec_lic", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("n_licences"),
            F.count_if(licences.status() == licences.REFUSED).alias("n_refused"),
        )
    )
    window = Window.partitionBy("desc_tipo_licencia").orderBy(
        month_index("month_start")
    )
    return monthly_df.withColumn(
        "n_last_12",
        F.sum("n_licences").over(window.rangeBetween(1 - TRAILING_MONTHS, 0)),
    )


def latest_licence_per_terrace(spark: SparkSession, source: str) -> DataFrame:
    """Join each terrace row to the most recently decided licence of its premises, breaking ties by file order.

    Only licences with a parseable date are candidates. Unmatched terraces are kept, with `n_candidates` set to 0.
    """
    raw_terraces_df, raw_licences_df = read_tables(
        spark, source, "terraces", "licences"
    ).values()
    parsed_df = evaluate_once(
        raw_licences_df, {"fecha_dec_lic": parse_date("fecha_dec_lic")}
    )
    licence_columns = [
        F.col("row_no").alias("licence_row_no"),
        "fecha_dec_lic",
        "ref_licencia",
        licences.STATUS_COLUMN,
    ]
    latest_df = (
        parsed_df.dropna(subset=["id_local", "fecha_dec_lic"])
        .groupBy("id_local")
        .agg(
            F.count("*").alias("n_candidates"),
            first_by(
                licence_columns,
                [descending_sort_key(F.unix_date("fecha_dec_lic")), "row_no"],
            ).alias("latest"),
        )
    )
    joined_df = attach(
        raw_terraces_df.select("row_no", "id_terraza", "id_local"),
        latest_df,
        pairs.JOIN_KEY,
    )
    flattened_df = (
        joined_df.select("*", "latest.*").drop("latest").fillna({"n_candidates": 0})
    )
    return transform_columns(
        flattened_df, ["ref_licencia", licences.STATUS_COLUMN], clean
    )
