"""Evaluate models on held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    attempt,
    collect_sorted_rows,
    query_unit_vectors,
)
from tillsight.operators.clustering import refine_clusters
from tillsight.plans.learning.chargeback_risk import chargeback_risk_model
from tillsight.plans.learning.feedback_models import (
    feedback_sentiment_model,
    feedback_theme_model,
)
from tillsight.plans.learning.topics import feedback_topic_clusters
from tillsight.sources.literals import create_local_dataframe

EARLIER = date(2025, 8, 31)
LATER = date(2025, 9, 1)


def comment(feedback_id, day, text, **extra_fields):
    return {
        "feedback_id": feedback_id,
        "feedback_date": day,
        "feedback_text": text,
        **extra_fields,
    }


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_sentiment_predictions_agree_with_holdout_ratings(spark, request, tables):
    predictions = feedback_sentiment_model(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert all(0 <= row.positive_score <= 1 for row in predictions)
    rated = [row for row in predictions if row.rating in (1, 2, 4, 5)]
    assert (
        np.mean([(row.sentiment == "positive") == (row.rating > 3) for row in rated])
        >= 0.85
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_themes_agree_with_holdout_labels(
    spark, request, tables, warehouse, warehouse_dir
):
    predictions = feedback_theme_model(
        spark, request.getfixturevalue(tables), warehouse_dir
    ).collect()
    labelled = [row for row in predictions if row.recorded_theme is not None]
    accuracy = np.mean([row.model_theme == row.recorded_theme for row in labelled])
    assert accuracy >= 0.75
    assert np.mean([row.confidence for row in labelled]) == pytest.approx(
        accuracy, abs=0.15
    )
    matrix = warehouse.table("feedback_theme_confusion").read().collect()
    assert {row[:2]: row.feedback_count for row in matrix} == Counter(
        row[1:3] for row in predictions
    )


def test_sentiment_scores_depend_only_on_text(spark, tables_of):
    data_dir = tables_of(
        merchant_feedback=[
            comment("good", EARLIER, "quick and kind", rating=5),
            comment("bad", EARLIER, "slow and rude", rating=1),
            comment("ignored", EARLIER, "slow and rude", rating=10),
            comment("undated", None, "quick", rating=1),
            comment("silent", LATER, None),
            comment("a", LATER, "so quick", rating=1),
            comment("b", LATER, "SO QUICK", rating=5),
            comment("empty", LATER, ""),
        ]
    )
    scored_df = feedback_sentiment_model(spark, data_dir)
    scores = dict(collect_sorted_rows(scored_df, "feedback_id", "positive_score"))
    assert set(scores) == {"a", "b", "empty"}
    assert scores["a"] == scores["b"] > 0.5


def test_models_handle_empty_or_single_class_training_data(spark, tables_of):
    test_row = comment("new", LATER, "anything")
    train_row = comment("old", EARLIER, "slow", rating=1, feedback_theme="onboarding")
    for train_rows, theme, score in (
        ([], (None, None), 0.5),
        ([train_row], ("onboarding", 1.0), 0.0),
    ):
        data_dir = tables_of(merchant_feedback=[*train_rows, test_row])
        assert collect_sorted_rows(feedback_theme_model(spark, data_dir)) == [
            ("new", None, *theme)
        ]
        assert collect_sorted_rows(
            feedback_sentiment_model(spark, data_dir), "positive_score"
        ) == [(score,)]


def test_theme_model_supports_many_classes(spark, tables_of):
    comments = [
        comment(f"{day} {i}", day, f"the part{i} broke", feedback_theme=f"theme {i}")
        for i in range(501)
        for day in (EARLIER, LATER)
    ]
    predictions = feedback_theme_model(
        spark, tables_of(merchant_feedback=comments)
    ).collect()
    assert len(predictions) == 501 and all(
        row.model_theme == row.recorded_theme for row in predictions
    )


def test_chargeback_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    scored_pdf = chargeback_risk_model(spark, large_dir).toArrow().to_pandas()
    assert scored_pdf.risk_score.between(0, 1).all() and scored_pdf.auth_id.is_unique
    labelled_pdf = scored_pdf.dropna()
    is_disputed = labelled_pdf.chargeback_flag.astype(bool)
    positive_ranks = labelled_pdf.risk_score.rank()[is_disputed]
    roc_auc = (positive_ranks.mean() - (is_disputed.sum() + 1) / 2) / (
        ~is_disputed
    ).sum()
    assert roc_auc >= 0.72
    assert 0.7 <= labelled_pdf.risk_score.mean() / is_disputed.mean() <= 1.3


def test_chargeback_risk_has_no_label_leakage(spark, tables_of):
    train_rows = [
        attempt(f"e{i}", amount=str(i), chargeback_flag=i % 7 == 6) for i in range(28)
    ]

    def score_holdout(flag):
        test_rows = [
            attempt("small", day="2025-09-01", amount="1", chargeback_flag=flag),
            attempt(
                "odd",
                None,
                "2025-09-02",
                None,
                payment_product_id=None,
                chargeback_flag=flag,
            ),
            attempt("refused", day="2025-09-02", result="Declined"),
        ]
        scored_df = chargeback_risk_model(
            spark, tables_of(authorisations=train_rows + test_rows + test_rows)
        )
        return collect_sorted_rows(scored_df, "auth_id", "risk_score")

    undisputed_scores = score_holdout(False)
    assert [auth_id for auth_id, _ in undisputed_scores] == ["odd", "small"]
    assert_same_rows(score_holdout(True), undisputed_scores)


@pytest.mark.parametrize("tables, tightness", [("odd_dir", 1), ("large_dir", 0.65)])
def test_topic_clusters_are_a_converged_kmeans_solution(
    spark, request, tables, tightness
):
    data_dir = request.getfixturevalue(tables)
    vectors = query_unit_vectors(
        data_dir, "SELECT feedback_id, text_vector FROM merchant_feedback"
    )
    rows = feedback_topic_clusters(spark, data_dir).collect()
    assert sorted(row.feedback_id for row in rows) == sorted(vectors)
    points = np.array([vectors[row.feedback_id] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == set(range(7))

    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(7)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert np.allclose([row.distance for row in rows], assigned_distances, atol=1e-6)
    assert (distances.argmin(axis=1) == cluster_ids).all()
    assert (
        assigned_distances.sum()
        <= tightness * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert sorted(feedback_topic_clusters(spark, data_dir).collect()) == sorted(rows)


@pytest.mark.parametrize("distinct, used", [(7, 7), (3, 3)])
def test_empty_clusters_are_reseeded_while_distinct_points_remain(
    spark, distinct, used
):
    vectors = np.eye(8)[[0] * 500 + list(range(distinct))]
    points_df = create_local_dataframe(
        spark, zip(vectors.tolist()), "vector array<float>"
    )
    clustering = refine_clusters(points_df, vectors[:2], clusters=7)
    assignments = clustering.assign(points_df).collect()
    assert {row.cluster_id for row in assignments} == set(range(used))
    assert max(row.distance for row in assignments) == 0
