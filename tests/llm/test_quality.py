"""Test text statistics against plain Python, and both quality models against unseen labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import quality_classifier as classifier
from lakeferry.llm import queries
from lakeferry.llm.corpus import is_held_out, read_documents, read_labels
from lakeferry.llm.label_model import fit_label_model
from lakeferry.llm.quality_rules import assess_quality
from lakeferry.llm.text_statistics import text_statistics
from tests.building import table
from tests.comparing import get_physical_plan
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpora import documents, collect_by_doc_id

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_counts_match_brute_force(spark, small_texts):
    rng = random.Random(1)
    parts = ["a", "b", "😀", "#<", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    texts += [*small_texts, None, "", "a a a", "a a a a", "x" * 1_000_000]
    texts += ["\n".join(f"{i % 70_000} x" for i in range(100_000))]
    statistics = text_statistics(documents(spark, texts))
    assert "Python" not in get_physical_plan(statistics)
    assert collect_by_doc_id(statistics, *COUNT_COLUMNS) == [
        compute_quality_counts(text) for text in texts
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.balance == pytest.approx(0.7, abs=0.02)


def test_weighted_vote_drops_low_quality_and_can_override_a_failed_rule(
    spark, medium_tables
):
    result = queries.quality_rules(spark, medium_tables)
    assert result.where("kept AND objections != ''").count() > 0
    labelled = result.join(read_labels(spark, medium_tables), "doc_id").toPandas()
    assert not labelled[labelled.base_failed].kept.any()
    base_passed = labelled[~labelled.base_failed]
    assert base_passed[base_passed.quality == 1].kept.mean() >= 0.99
    assert base_passed[base_passed.quality == 0].kept.mean() <= 0.05


def test_votes_cannot_override_hard_thresholds(spark):
    def make_text(num_distinct, num_repeated=0):
        return " ".join(
            [f"word{i}" for i in range(num_distinct)] + ["again"] * num_repeated
        )

    docs = documents(
        spark,
        [make_text(49), make_text(50), make_text(30, 30), make_text(30, 31), None],
    )
    result, accuracies = assess_quality(docs, {"lenient": F.lit(1)})
    assert collect_by_doc_id(result, "kept") == [False, True, True, False, False]
    assert list(accuracies) == ["lenient"]


def test_fourier_features_approximate_gaussian_kernel():
    scales = np.array([1.0, 3.0])
    points = np.random.default_rng(3).normal(size=(9, 2))
    features = classifier.FourierFeatures.draw(scales, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_decreasing_bins_by_weight():
    bins = [(0.4, 0.0, 2), (0.1, 0.1, 1), (0.2, 0.6, 1), (0.3, 1.0, 1), (0.5, 0.9, 5)]
    knots, values = classifier.fit_isotonic_curve(bins)
    assert list(knots) == [0.1, 0.2, 0.3, 0.4, 0.5]
    assert values == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.9])


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    points = np.random.default_rng(4).random((300, 12))
    quality = (np.abs(points[:, 0] - 0.5) < 0.25).astype(float)
    doc_features = table(
        spark, "doc_id bigint, statistics array<double>", enumerate(points.tolist())
    )
    labels = table(
        spark, "doc_id bigint, quality double", [*enumerate(quality)] * 2 + [(0, None)]
    )
    model = classifier.fit_quality_model(
        doc_features.repartition(7), labels, features=40, ridge=0.5
    )
    design_matrix = model.features(points)
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.5 * np.eye(41), design_matrix.T @ quality
    )
    assert model.weights == pytest.approx(expected)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels = read_labels(spark, medium_tables)
    scored = queries.quality_classifier(spark, medium_tables)
    held_out = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = read_documents(spark, medium_tables).select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rescored = queries.quality_classifier(spark, str(tmp_path))
    assert collect_by_doc_id(rescored, "score") == pytest.approx(
        collect_by_doc_id(scored, "score"), abs=1e-5
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_scores_are_constant_with_empty_or_single_class_labels(spark, known, score):
    doc_features = classifier.extract_document_features(
        documents(spark, ["some words", None, ""])
    )
    model = classifier.fit_quality_model(
        doc_features, table(spark, "doc_id int, quality int", known)
    )
    assert (
        collect_by_doc_id(classifier.score_quality(doc_features, model), "score")
        == [score] * 3
    )
