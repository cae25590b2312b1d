"""Test the ML jobs for holdout performance, label leakage and behaviour with minimal training data."""

import math

import numpy as np
import pytest

from kerbstone.plans.learning.catalogue import learn_book_category, learn_page_counts
from kerbstone.plans.learning.neighbourhoods import learn_neighbourhood
from kerbstone.plans.learning.refusals import learn_licence_refusal
from kerbstone.plans.learning.terrace_sizes import (
    learn_terrace_area,
    terrace_size_segments,
)
from kerbstone.storage.models import ModelStore
from tests.support import (
    assert_same_rows,
    records,
    collect_sorted_rows,
    get_sample_folder,
    write_source,
)

VALID_COORDINATES = {"coordenada_x_local": "1", "coordenada_y_local": "1"}

# Each case is (job, source table, column values that set the label, expected prediction for that label).
LABEL_CASES = [
    pytest.param(learn_page_counts, "books", {"page_count": 9000}, 9000.0, id="pages"),
    pytest.param(
        learn_book_category, "books", {"categories": ["Remo"]}, "remo", id="category"
    ),
    pytest.param(
        learn_terrace_area, "terraces", {"superficie_es": "9000"}, 9000.0, id="area"
    ),
    pytest.param(
        learn_licence_refusal,
        "licences",
        {"desc_tipo_situacion_licencia": "Denegada"},
        1.0,
        id="refusal",
    ),
    pytest.param(
        learn_neighbourhood,
        "premises",
        {"desc_barrio_local": "Sol"},
        "sol",
        id="neighbourhood",
    ),
]


def read_train_and_holdout(job, target):
    predictions_df = job(target.spark, get_sample_folder("sf0.01"), target.path)
    predictions_pdf = predictions_df.toDF(
        "row_no", "split_name", "known", "guess"
    ).toPandas()
    return (
        predictions_pdf[predictions_pdf.split_name == "train"],
        predictions_pdf[predictions_pdf.split_name == "holdout"],
    )


@pytest.mark.parametrize(
    ("job", "allowed"), [(learn_page_counts, 0.7), (learn_terrace_area, 0.5)]
)
def test_regressors_outperform_mean_baseline(spark, target, job, allowed):
    train, holdout = read_train_and_holdout(job, target)
    median_error = (holdout.known - holdout.guess).abs().median()
    assert median_error <= allowed * (holdout.known - train.known.mean()).abs().median()
    assert target.read_log().first().median_error == pytest.approx(
        median_error, rel=0.1
    )


@pytest.mark.parametrize("job", [learn_book_category, learn_neighbourhood])
def test_classifiers_meet_holdout_accuracy_threshold(spark, target, job):
    train, holdout = read_train_and_holdout(job, target)
    accuracy = (holdout.known == holdout.guess).mean()
    assert accuracy >= 0.75 and set(holdout.guess) <= set(train.known)
    assert target.read_log().first().accuracy == pytest.approx(accuracy)


def test_refusal_model_meets_holdout_auc_threshold(spark, target):
    _, holdout = read_train_and_holdout(learn_licence_refusal, target)
    refused_scores, granted_scores = (
        holdout.guess[holdout.known == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(refused_scores[:, None] - granted_scores).mean() + 1) / 2
    assert auc >= 0.7
    assert target.read_log().first().roc_auc == pytest.approx(auc, abs=0.005)
    assert ModelStore(target, "licence_refusal").latest().stages


@pytest.mark.parametrize(("job", "table", "label", "prediction"), LABEL_CASES)
def test_predicts_edge_case_rows_without_holdout_label_leakage(
    spark, odd, tmp_path, job, table, label, prediction
):
    relabelled = [
        {**row, **label} if row["row_no"] % 5 == 0 else row
        for row in records(odd, table)
    ]
    sources = odd, write_source(tmp_path, **{table: relabelled})
    before, after = (
        [(row[0], row[-1]) for row in collect_sorted_rows(job(spark, source))]
        for source in sources
    )
    assert all(isinstance(predicted, type(prediction)) for _, predicted in before)
    assert all(
        isinstance(predicted, str) or 0 < predicted < math.inf
        for _, predicted in before
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(("job", "table", "label", "prediction"), LABEL_CASES)
def test_trains_on_single_row_and_predicts_null_without_training_data(
    spark, tmp_path, job, table, label, prediction
):
    distant_row = {"row_no": 2, "coordenada_x_local": "9e9", "coordenada_y_local": "1"}
    for row_no, expected in [(1, prediction), (5, None)]:
        source = write_source(
            tmp_path / str(row_no),
            **{table: [{"row_no": row_no, **VALID_COORDINATES, **label}, distant_row]}
        )
        assert_same_rows(
            [row[-1:] for row in collect_sorted_rows(job(spark, source))],
            [(expected,)] * 2,
        )


def test_segments_are_compact_and_ordered_by_size(spark, target):
    segments_pdf = terrace_size_segments(
        spark, get_sample_folder("sf0.01"), target.path
    ).toPandas()
    feature_columns = ["log_area", "log_mesas", "log_sillas"]
    centroids = segments_pdf.groupby("segment")[feature_columns].mean()
    points = segments_pdf[feature_columns].to_numpy()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.log_area.is_monotonic_increasing
    )

    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]
    assert (
        assigned_squared_distances.sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (assigned_squared_distances == squared_distances.min(axis=1)).mean() >= 0.95
    assert_same_rows(
        collect_sorted_rows(
            target.table("terrace_segment_centres").read().drop("n_rows")
        ),
        centroids.itertuples(),
    )


def test_identical_points_share_a_segment_and_segment_ids_are_consecutive(
    spark, tmp_path
):
    terraces = [
        {"superficie_es": area, "mesas_es": 1, "sillas_es": 1}
        for area in ("90", "2", "2", "0", "x")
    ]
    segments_df = terrace_size_segments(
        spark, write_source(tmp_path, terraces=terraces)
    )
    assert collect_sorted_rows(segments_df.select("row_no", "segment")) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
