"""Regression and clustering models of terrace area, table count and chair count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import positive_or_null
from kerbstone.functions.text import clean
from kerbstone.operators.columns import evaluate_once
from kerbstone.plans.learning.training import fit_predict_log_ridge, train, with_split
from kerbstone.registers import terraces
from kerbstone.session import create_small_dataframe
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

N_SEGMENTS = 4

_FEATURE_COLUMNS = ("log_area", "log_mesas", "log_sillas")
_CENTROID_SCHEMA = (
    "segment int, n_rows bigint, log_area double, log_mesas double, log_sillas double"
)


def learn_terrace_area(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict every terrace's area from its tables, chairs, placement and season, to impute unparseable areas."""
    tables = F.log(positive_or_null("mesas_es"))
    chairs = F.log(positive_or_null("sillas_es"))
    # When one count is missing, the other is more informative, so it gets a separate coefficient for that case.
    features = {
        "log_tables": tables,
        "log_chairs": chairs,
        "log_tables_alone": F.when(chairs.isNull(), tables),
        "log_chairs_alone": F.when(tables.isNull(), chairs),
        "unknown_counts": F.concat_ws(
            " ", F.when(tables.isNull(), "tables"), F.when(chairs.isNull(), "chairs")
        ),
        "placement": clean("desc_ubicacion_terraza"),
        "season": clean("desc_periodo_terraza"),
    }
    df = read_table(spark, source, "terraces").withColumns(
        {"known_area": terraces.known_area(), **features}
    )
    df = with_split(df.select("row_no", "known_area", *features), "known_area")
    output = Target(spark, target)
    return fit_predict_log_ridge(
        df, list(features), "known_area", "predicted_area", output, "terrace_area"
    )


def terrace_size_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster terraces into four segments with k-means on log-scaled area, tables and chairs.

    Segments are numbered from 1 in ascending order of terrace size. Stores the model and the segment centroids.
    """
    sizes = (
        terraces.known_area(),
        positive_or_null("mesas_es"),
        positive_or_null("sillas_es"),
    )
    df = evaluate_once(
        read_table(spark, source, "terraces"),
        dict(zip(_FEATURE_COLUMNS, map(F.log1p, sizes), strict=True)),
    )
    points, n_points = ScratchSpace(spark).keep_counted(
        df.select("row_no", *_FEATURE_COLUMNS).dropna()
    )
    output = Target(spark, target)
    if n_points:
        stages = [
            VectorAssembler(inputCols=list(_FEATURE_COLUMNS), outputCol="features"),
            KMeans(
                k=N_SEGMENTS, seed=1, maxIter=100, tol=0.002, predictionCol="cluster"
            ),
        ]
        clustered = train(stages, points, output, "terrace_segments").transform(points)
    else:
        clustered = points.withColumn("cluster", F.lit(0))

    means = clustered.groupBy("cluster").agg(
        F.count("*"), *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS)
    )
    centroids = sorted(
        means.collect(),
        key=lambda centroid: [centroid[name] for name in _FEATURE_COLUMNS],
    )
    centroid_rows = [
        (segment, *centroid[1:]) for segment, centroid in enumerate(centroids, start=1)
    ]
    output.table("terrace_segment_centres").replace(
        create_small_dataframe(spark, centroid_rows, _CENTROID_SCHEMA).coalesce(1)
    )
    ids_by_size = F.lit([centroid.cluster for centroid in centroids]).cast("array<int>")
    return clustered.select(
        "row_no",
        *_FEATURE_COLUMNS,
        F.array_position(ids_by_size, F.col("cluster")).cast("int").alias("segment")
    )
