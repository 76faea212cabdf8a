"""Linear regression that is robust to label outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label"

# Huber threshold of 1.345 standard deviations, as a multiple of the median absolute residual.
_HUBER_THRESHOLD = 2.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per element of the ``features`` array."""

    intercept: float
    coefficients: Sequence[float]

    def prediction(self) -> Column:
        """Return the prediction for each row as a native column expression."""
        # Expanding the sum term by term would generate a method too large for the JVM to compile.
        weights = F.array(*map(F.lit, self.coefficients))
        terms = F.zip_with(FEATURES, weights, lambda feature, weight: feature * weight)
        return F.aggregate(
            terms, F.lit(float(self.intercept)), lambda acc, term: acc + term
        )


def fit_robust(
    train_df: DataFrame, max_iter: int = 2, reg_param: float = 1e-3
) -> LinearModel:
    """Regress ``label`` on the ``features`` array with Huber loss. ``train_df`` must not be empty.

    Uses iteratively reweighted least squares. Each fit accumulates the normal equations in a
    single pass, so the number of passes does not depend on the data.

    Features are recomputed on every pass, since they are much wider than their source columns.
    Materialize the source columns first if they are expensive to compute.
    """
    model = _fit_least_squares(train_df, F.lit(1.0), reg_param)
    for _ in range(max_iter):
        residual = F.abs(F.col(LABEL) - model.prediction())
        threshold = (
            _HUBER_THRESHOLD
            * train_df.agg(F.percentile_approx(residual, 0.5, 100)).first()[0]
        )
        if threshold < 1e-9:
            break
        model = _fit_least_squares(
            train_df, threshold / F.greatest(residual, F.lit(threshold)), reg_param
        )
    return model


def hash_encode_category(column: str, num_features: int) -> list[Column]:
    """Hash-encode a categorical column, including nulls, as features of 1 and -1.

    Each feature is one bit of the value's hash. A linear model can fit about ``num_features``
    categories independently, as with one-hot encoding. At higher cardinality the encodings
    overlap, and the most frequent categories are fitted best.
    """
    bits = (
        F.getbit(F.xxhash64(column, F.lit(i // 64)), F.lit(i % 64))
        for i in range(num_features)
    )
    return [bit * 2.0 - 1 for bit in bits]


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1.0).otherwise(0.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _fit_least_squares(
    train_df: DataFrame, weight: Column, reg_param: float
) -> LinearModel:
    weighted_df = train_df.select(
        array_to_vector(FEATURES).alias("vector"), LABEL, weight.alias("w")
    )
    estimator = LinearRegression(
        featuresCol="vector", weightCol="w", solver="normal", regParam=reg_param
    )
    model = estimator.fit(weighted_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())
