"""Values that cannot be read or cannot be right, and what a cleaning run removes."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.errors import UnparseableValuesError
from kerbstone.functions.dates import parse_date
from kerbstone.functions.numbers import parse_number, positive_or_null
from kerbstone.functions.text import clean
from kerbstone.functions.validity import unreadable
from kerbstone.operators.columns import evaluate_once, melt
from kerbstone.operators.duplicates import count_duplicates
from kerbstone.operators.outliers import sigma_clip
from kerbstone.operators.snapshots import union_all
from kerbstone.operators.sparsity import profile_completeness
from kerbstone.plans.cleaning.sparse_columns import DATASETS, compute_sparsity_counts
from kerbstone.registers import licences, sites, terraces
from kerbstone.session import map_concurrently, create_small_dataframe, run_concurrently
from kerbstone.sources.tables import read_table, read_tables
from kerbstone.storage.target import Target

# Columns where a parse failure rejects the row. An unparseable coordinate is only set to null.
FATAL_CHECKS = {
    "terraces": {"superficie_es": parse_number},
    "premises": {},
    "licences": {"fecha_dec_lic": parse_date},
}

_AUDIT_SCHEMA = (
    "dataset string, n_rows bigint, columns_dropped bigint, cells_dropped bigint, "
    "rows_rejected bigint, duplicates_removed bigint, rows_out bigint"
)


def strict_parse_rejects(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Store every area, date and coordinate that cannot be read. With `strict`, then fail on any fatal one.

    A finding is `fatal` if a load would reject its row: an area or a date, but not a coordinate.
    """
    return store_unreadable_values(
        read_tables(spark, source, *FATAL_CHECKS), Target(spark, target), strict
    )


def store_unreadable_values(
    registers: Mapping[str, DataFrame], target: Target, strict: bool
) -> DataFrame:
    """Store and return the parse failures in the three raw registers. If `strict` is set, raise if any is fatal."""

    def find_parse_failures(dataset: str) -> DataFrame:
        parsers = FATAL_CHECKS[dataset] | dict.fromkeys(
            sites.COORDINATE_COLUMNS, parse_number
        )
        values = {
            name: F.when(unreadable(name, parser), F.col(name))
            for name, parser in parsers.items()
        }
        invalid_df = melt(
            registers[dataset], [F.lit(dataset).alias("dataset"), "row_no"], values
        ).dropna(subset="value")
        is_fatal = ~F.col("column_name").isin(*sites.COORDINATE_COLUMNS)
        return invalid_df.withColumnRenamed("value", "raw_value").withColumn(
            "fatal", is_fatal
        )

    table = target.table("unreadable_values")
    failures_df = table.store(union_all(map(find_parse_failures, FATAL_CHECKS)))
    if strict and (n_fatal := failures_df.filter("fatal").count()):
        raise UnparseableValuesError(
            f"{n_fatal} areas or dates cannot be read; they are listed in {table.path}"
        )
    return failures_df


def clip_area_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag mistyped areas by sigma-clipping the area per table at three standard deviations until convergence.

    Each placement is clipped independently. `removed_in_round` is the iteration that removed a row, or null.
    """
    ratio_exprs = {
        "area_per_table": terraces.known_area() / positive_or_null("mesas_es")
    }
    terraces_df = evaluate_once(
        read_table(spark, source, "terraces"), ratio_exprs
    ).dropna(subset="area_per_table")
    ratios_df = terraces_df.select(
        "row_no", clean("desc_ubicacion_terraza").alias("placement"), "area_per_table"
    )
    return sigma_clip(
        ratios_df, "placement", "area_per_table", removed_in="removed_in_round"
    )


def cleaning_run_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the columns, cells and rows that cleaning removes per dataset, and append the counts to the run log."""
    raw_tables = read_tables(spark, source, *DATASETS)
    profiles, n_rejected_terraces, valid_licence_counts = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark,
            lambda df: profile_completeness(df, exclude=sites.LINEAGE_COLUMNS),
            raw_tables.values(),
        ),
        terraces.screen(raw_tables["terraces"]).rejected.count,
        count_duplicates(
            licences.validate_rows(raw_tables["licences"]).accepted, licences.DEDUP_KEY
        ).first,
    )
    audit_rows = []
    for dataset, profile in zip(DATASETS, profiles, strict=True):
        drop_counts = {
            "terraces": (n_rejected_terraces, 0),
            "licences": (
                profile.n_rows - valid_licence_counts.n_rows,
                valid_licence_counts.n_duplicates,
            ),
        }.get(dataset, (0, 0))
        audit_rows.append(
            (
                dataset,
                *compute_sparsity_counts(profile).values(),
                *drop_counts,
                profile.n_rows - sum(drop_counts),
            )
        )
    audit_df = create_small_dataframe(spark, audit_rows, _AUDIT_SCHEMA)
    Target(spark, target).table("cleaning_runs").append(
        audit_df.withColumn("run_at", F.lit(datetime.now(UTC)))
    )
    return audit_df
