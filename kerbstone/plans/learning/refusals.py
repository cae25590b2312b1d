"""Predict the probability that a licence is refused."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import positive_or_null
from kerbstone.functions.text import clean, map_values
from kerbstone.plans.learning.training import (
    split,
    store_predictions,
    train_logistic,
    with_probability,
    with_split,
)
from kerbstone.registers import licences
from kerbstone.sources.tables import read_table
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

REG_PARAM = 0.002
SCORE_DECIMALS = 4

_MODEL_NAME = "licence_refusal"


def learn_licence_refusal(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score every licence's risk of refusal by logistic regression on its type, capacity, district and site status.

    Stores the model and the scores, and logs the holdout ROC AUC.
    """
    features = {
        "licence_type": clean("desc_tipo_licencia"),
        "capacity_band": F.floor(F.log2(positive_or_null("aforo"))).cast("string"),
        "district": clean("desc_distrito_local"),
        "site_status": clean("desc_situacion_local"),
    }
    is_refused = map_values(
        licences.status(), {licences.REFUSED: True, licences.GRANTED: False}
    )
    features_df = read_table(spark, source, "licences").withColumns(
        {"refused": is_refused, **features}
    )
    output = Target(spark, target)
    with ScratchSpace(spark) as scratch:
        df = with_split(
            scratch.keep(features_df.select("row_no", "refused", *features)), "refused"
        )
        model = train_logistic(
            split(df, "train"),
            list(features),
            "refused",
            F.lit(1),
            REG_PARAM,
            output,
            _MODEL_NAME,
        )
        scored = with_probability(df, model, "refusal_score")
        stored = store_predictions(
            scored, "refused", "refusal_score", output, _MODEL_NAME
        )
    output.log(
        _MODEL_NAME,
        **compute_auc_metrics(split(stored, "holdout"), "refusal_score", "refused")
    )
    return stored


def compute_auc_metrics(
    df: DataFrame, score: str, label: str
) -> dict[str, float | None]:
    """Return the scored row count and ROC AUC, computed from a histogram of scores between 0 and 1."""
    bins = df.dropna(subset=score).groupBy(F.round(score, SCORE_DECIMALS))
    n_positive = n_negative = n_concordant = 0
    for _, bin_positives, bin_negatives in sorted(
        bins.agg(F.count_if(label), F.count_if(~F.col(label))).collect()
    ):
        n_concordant += bin_positives * (n_negative + bin_negatives / 2)
        n_positive = n_positive + bin_positives
        n_negative = n_negative + bin_negatives
    auc = (
        n_concordant / (n_positive * n_negative) if n_positive and n_negative else None
    )
    return {"n_holdout": n_positive + n_negative, "roc_auc": auc}
