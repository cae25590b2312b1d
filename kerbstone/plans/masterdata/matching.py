"""Match licences to premises when their premises id is null or not in the register."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import safe_divide
from kerbstone.operators.duplicates import keep_first
from kerbstone.operators.joins import attach, matching, unmatched
from kerbstone.plans.learning.training import (
    split,
    train_logistic,
    with_probability,
    with_split,
)
from kerbstone.plans.masterdata.candidates import (
    MATCH_FEATURES,
    extract_match_attributes,
    build_match_candidates,
)
from kerbstone.session import map_concurrently, run_concurrently
from kerbstone.sources.tables import read_tables
from kerbstone.storage.scratch import ScratchSpace
from kerbstone.storage.target import Target

MIN_SCORE = 0.8
# Mask one in this many premises during training, so the model sees examples with no correct candidate.
MASK_ONE_IN = 4
REG_PARAM = 0.0001

_MODEL_NAME = "licence_matching"


def match_licences_to_premises(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Suggest a premises for each licence whose `link_status` is 'missing' (no id) or 'unknown' (not registered).

    Candidates are scored by a logistic regression trained on the licences that are already linked.
    `match_score` is the top candidate's probability, and `matched_id_local` is that candidate if the score is at
    least `min_score`. The result is stored, and precision and recall on held-out linked licences are logged.
    """
    licences, premises = read_tables(spark, source, "licences", "premises").values()
    premises = premises.dropna(subset="id_local")
    output = Target(spark, target)
    input_dfs = (
        premises,
        matching(licences, premises, ["id_local"]),
        unmatched(licences, premises, ["id_local"]),
    )
    with ScratchSpace(spark) as scratch:
        register, linked_df, unlinked_df = map_concurrently(
            spark, lambda df: scratch.keep(extract_match_attributes(df)), input_dfs
        )
        model, candidates = run_concurrently(
            spark,
            lambda: _train_match_model(linked_df, register, min_score, output, scratch),
            lambda: scratch.keep(
                build_match_candidates(unlinked_df, register, linked_df, scratch)
            ),
        )
        matches = attach(
            unlinked_df,
            _select_best_candidates(candidates, model).drop("id_local"),
            ["row_no"],
        ).select(
            "row_no",
            "id_local",
            F.when(F.isnull("id_local"), "missing")
            .otherwise("unknown")
            .alias("link_status"),
            F.when(F.col("score") >= min_score, F.col("candidate")).alias(
                "matched_id_local"
            ),
            F.col("score").alias("match_score"),
        )
        return output.table("licence_matches").store(matches)


def _train_match_model(
    linked_df: DataFrame,
    register: DataFrame,
    min_score: float,
    target: Target,
    scratch: ScratchSpace,
) -> PipelineModel | None:
    """Train the match model and log its holdout metrics.

    Half of the linked licences serve as reference data and the other half as examples, to avoid label leakage.
    """
    is_unmasked = F.pmod(F.xxhash64("id_local"), F.lit(MASK_ONE_IN)) != 0
    is_reference = F.xxhash64("row_no") < 0
    examples = linked_df.filter(~is_reference)
    reference_licences = linked_df.filter(is_reference & is_unmasked)
    candidates = build_match_candidates(
        examples, register.filter(is_unmasked), reference_licences, scratch
    )
    candidates = with_split(scratch.keep(candidates), "id_local")

    # Weight by the square root of the count so that premises with many licences do not dominate.
    is_match = F.col("candidate") == F.col("id_local")
    train_df = (
        split(candidates, "train")
        .groupBy(is_match.alias("is_right"), "id_local", *MATCH_FEATURES)
        .count()
    )
    model = train_logistic(
        train_df,
        MATCH_FEATURES,
        "is_right",
        F.sqrt("count"),
        REG_PARAM,
        target,
        _MODEL_NAME,
    )

    n_matchable = split(
        with_split(examples.filter(is_unmasked), "id_local"), "holdout"
    ).count()
    accepted_df = _select_best_candidates(split(candidates, "holdout"), model).filter(
        F.col("score") >= min_score
    )
    metrics_df = accepted_df.agg(
        safe_divide(F.count_if(is_match), F.count("*")).alias("precision"),
        safe_divide(F.count_if(is_match), F.lit(n_matchable)).alias("recall"),
    )
    target.log(_MODEL_NAME, n_holdout=n_matchable, **metrics_df.first().asDict())
    return model


def _select_best_candidates(
    candidates: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return the highest-scoring candidate for each licence."""
    scored_df = with_probability(candidates, model, "score").select(
        "row_no", "id_local", "candidate", "score"
    )
    return keep_first(scored_df, ["row_no"], [-F.col("score"), "candidate"])
