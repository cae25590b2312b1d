"""Shared ML helpers: train/holdout splitting, model training and persistence, and holdout metrics."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.storage.models import ModelStore
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

HOLDOUT_MODULUS = 5
# Feature hashing dimensions for categorical features. Ridge regression holds a square matrix of that size in memory.
LOGISTIC_NUM_FEATURES = 4096
RIDGE_NUM_FEATURES = 512
RIDGE_REG_PARAM = 0.001
# Log-scale predictions are clipped to this magnitude so that exp() neither overflows nor underflows to 0.
MAX_LOGARITHM = 700.0


def with_split(df: DataFrame, label: str) -> DataFrame:
    """Add `split_name`: 'unknown' if the label is null, 'holdout' for every fifth row number, otherwise 'train'."""
    is_holdout = F.col("row_no") % HOLDOUT_MODULUS == 0
    split_name = (
        F.when(F.isnull(label), "unknown")
        .when(is_holdout, "holdout")
        .otherwise("train")
    )
    return df.withColumn("split_name", split_name)


def split(df: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named split."""
    return df.filter(F.col("split_name") == name)


def train(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    target: Target,
    name: str,
) -> PipelineModel:
    """Fit, save and reload a pipeline, so that scoring always uses the persisted model."""
    store = ModelStore(target, name)
    store.save(Pipeline(stages=list(stages)).fit(train_df))
    return store.latest()


def train_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: Column,
    reg_param: float,
    target: Target,
    name: str,
) -> PipelineModel | None:
    """Train and save a binary logistic regression on categorical features. Return None without training rows.

    Rows with identical features and label are aggregated first, so the solver iterates over a few weighted rows.
    """
    grouped = train_df.groupBy(F.col(label).cast("double").alias("label"), *features)
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=LOGISTIC_NUM_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight", regParam=reg_param, tol=1e-4, family="binomial"
        ),
    ]
    with ScratchSpace(target.spark) as scratch:
        weighted_df, n_rows = scratch.keep_counted(
            grouped.agg(F.sum(weight).alias("weight"))
        )
        return train(stages, weighted_df, target, name) if n_rows else None


def with_probability(
    df: DataFrame, model: PipelineModel | None, output_column: str
) -> DataFrame:
    """Add a column with the logistic model's positive-class probability, or null if there is no model."""
    if model is None:
        return df.withColumn(output_column, F.lit(None).cast("double"))
    return model.transform(df).withColumn(
        output_column, vector_to_array("probability")[1]
    )


def fit_predict_log_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    prediction: str,
    target: Target,
    name: str,
) -> DataFrame:
    """Fit a ridge regression on the log of a positive label, score every row and store the predictions.

    The log transform makes effects multiplicative and limits the impact of outliers, such as a value entered ten
    times too large. String features are hashed, so the model size is fixed and training takes one pass. Logs the
    holdout median absolute error alongside that of a baseline that always predicts the training mean.
    """
    train_df = split(df, "train")
    mean = train_df.agg(F.avg(label)).first()[0]
    if mean is None:
        scored = df.withColumn(prediction, F.lit(None).cast("double"))
    else:
        stages = [
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=RIDGE_NUM_FEATURES,
            ),
            LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM),
        ]
        model = train(stages, train_df.withColumn("label", F.log(label)), target, name)
        clipped = F.greatest(
            F.least("prediction", F.lit(MAX_LOGARITHM)), F.lit(-MAX_LOGARITHM)
        )
        scored = model.transform(df).withColumn(prediction, F.exp(clipped))

    stored = store_predictions(scored, label, prediction, target, name)
    metrics = split(stored, "holdout").agg(
        F.count("*").alias("n_holdout"),
        F.percentile_approx(F.abs(F.col(label) - F.col(prediction)), 0.5).alias(
            "median_error"
        ),
        F.percentile_approx(
            F.abs(F.col(label) - F.lit(mean).cast("double")), 0.5
        ).alias("median_error_of_mean"),
    )
    target.log(name, **metrics.first().asDict())
    return stored


def store_predictions(
    scored: DataFrame, label: str, prediction: str, target: Target, name: str
) -> DataFrame:
    """Write each row's number, split, label and prediction, and return the stored table."""
    return target.table(f"{name}_predictions").store(
        scored.select("row_no", "split_name", label, prediction)
    )


def store_class_predictions(
    scored: DataFrame, label: str, prediction: str, target: Target, name: str
) -> DataFrame:
    """Store predicted labels and log the holdout accuracy."""
    stored = store_predictions(scored, label, prediction, target, name)
    is_correct = F.col(label).eqNullSafe(F.col(prediction)).cast("int")
    metrics = split(stored, "holdout").agg(
        F.count("*").alias("n_holdout"), F.avg(is_correct).alias("accuracy")
    )
    target.log(name, **metrics.first().asDict())
    return stored
