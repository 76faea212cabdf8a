"""Calibrated document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
computes partial sums of the normal equations, so training uses every labelled row and collects
only one small matrix to the driver. Isotonic regression then maps ridge scores to probabilities.
It is fitted on closed-form leave-one-out scores, so no separate calibration set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.chunks import Columns, map_partitions
from lakeferry.llm.corpus import document_id
from lakeferry.llm.text_statistics import share, text_statistics
from lakeferry.plans.scratch import materialize

# (numerator, denominator) columns for each ratio feature.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_odd_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_finished_lines", "n_lines"),
)
_NUM_STATISTICS = len(_RATIO_FEATURES) + 3

# Calibration clips scores to this range and rounds to three decimals, giving at most 3,001 bins.
_SCORE_RANGE = -1.0, 2.0
_SCORE_DECIMALS = 3

_MIN_FEATURE_SCALE = 0.05
_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map for a kernel with the given length scales."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), num_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        basis = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([basis, np.ones(len(basis))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights over Fourier features, with an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its ``statistics`` vector, materialized for training and scoring."""
    sizes = (
        F.col("n_words"),
        share("word_chars", "n_words"),
        share("n_words", "n_lines"),
    )
    statistics = F.array(
        *map(F.log1p, sizes), *(share(*pair) for pair in _RATIO_FEATURES)
    )
    return materialize(
        text_statistics(docs).select("doc_id", statistics.alias("statistics"))
    )


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents that have a ``quality`` label (0 to 1) in ``labels_df``.

    Null labels and ids are dropped, and multiple labels for an id are averaged. With no labels,
    the model scores every document 0.5. ``bandwidth`` is the kernel length scale, in standard
    deviations of each statistic over all of ``features_df``.
    """
    stddevs = features_df.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(_NUM_STATISTICS))
    ).first()
    scales = bandwidth * np.array(
        [max(round(std or 0, 6), _MIN_FEATURE_SCALE) for std in stddevs]
    )
    fourier = FourierFeatures.draw(scales, features, seed)
    valid_labels_df = labels_df.select(
        document_id(), F.col("quality").cast("double")
    ).dropna()
    targets_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg("quality").alias("quality")
    )
    train_df = materialize(
        features_df.join(targets_df, "doc_id").select("statistics", "quality")
    )

    gram, moments = _normal_equations(train_df, fourier)
    # Avoid np.linalg.inv: it uses OpenBLAS's threaded LU, which can deadlock after the JVM fork.
    inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    bins = _leave_one_out_scores(train_df, fourier, inverse, weights)
    return QualityModel(fourier, weights, *fit_isotonic_curve(bins or [(0.0, 0.5, 1)]))


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that quality is 1 given only the text."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, design in _iter_design_matrices(batches, model.features):
            scores = np.interp(design @ model.weights, model.knots, model.probabilities)
            yield {"doc_id": batch["doc_id"], "score": scores.clip(0, 1).round(6)}

    return map_partitions(features_df, score_partition, "doc_id bigint, score double")


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (score, mean label, count) bins.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    bins, pools = sorted(bins), []
    for _, mean, count in bins:
        width = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_count, prev_width = pools.pop()
            mean = (mean * count + prev_mean * prev_count) / (count + prev_count)
            count = count + prev_count
            width = width + prev_width
        pools.append((mean, count, width))
    means, _, widths = zip(*pools, strict=True)
    return np.array([score for score, _, _ in bins]), np.repeat(means, widths)


def _normal_equations(
    train_df: DataFrame, fourier: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute ``X.T @ X`` and ``X.T @ y`` for the design matrix ``X`` and labels ``y``."""
    size = len(fourier.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((size, size + 1))
        for batch, design in _iter_design_matrices(batches, fourier):
            sums += design.T @ np.column_stack([design, batch["quality"].to_numpy()])
        if sums.any():
            yield {"equation": np.arange(size), "terms": list(sums)}

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            np.add.at(sums, batch["equation"].to_numpy(), _to_matrix(batch["terms"]))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield {"equation": nonzero_rows, "terms": list(sums[nonzero_rows])}

    schema = "equation bigint, terms array<double>"
    partial_sums_df = map_partitions(train_df, sum_partition, schema).repartition(
        "equation"
    )
    equations = np.zeros((size, size + 1))
    for equation, terms in map_partitions(
        partial_sums_df, merge_partial_sums, schema
    ).collect():
        equations[equation] = terms
    return equations[:, :-1], equations[:, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    fourier: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Compute leave-one-out scores and aggregate them into (score, mean label, count) bins."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, design in _iter_design_matrices(batches, fourier):
            leverage = ((design @ inverse) * design).sum(axis=1)
            scores = (design @ weights - leverage * batch["quality"].to_numpy()) / (
                1 - leverage
            )
            yield {"score": scores.clip(*_SCORE_RANGE), "quality": batch["quality"]}

    scores_df = map_partitions(
        train_df, score_partition, "score double, quality double"
    )
    bins = scores_df.groupBy(F.round("score", _SCORE_DECIMALS)).agg(
        F.avg("quality"), F.count("*")
    )
    return [tuple(row) for row in bins.collect()]


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], fourier: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            chunk = batch.slice(start, _BATCH_SIZE)
            yield chunk, fourier(_to_matrix(chunk["statistics"]))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
