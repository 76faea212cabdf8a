"""Customer models: repurchase prediction, income estimation and segmentation."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.numbers import fill_default
from lakeferry.operators.regression import (
    FEATURES,
    LABEL,
    LinearModel,
    hash_encode_category,
    clip,
    fit_robust,
    indicator,
)
from lakeferry.plans.scratch import materialize, materialize_measured
from lakeferry.sales.facts import customer_sales

INCOME_CATEGORICAL_FEATURES = (
    "englisheducation",
    "englishoccupation",
    "houseownerflag",
)
INCOME_COUNT_FEATURES = ("totalchildren", "numberchildrenathome", "numbercarsowned")


def predict_repurchase_probability(
    sales: DataFrame, cutoff: date, horizon_days: int = 92, past_horizons: int = 3
) -> DataFrame:
    """Predict each past buyer's ``probability`` of ordering within the horizon after the cutoff.

    Trains a logistic regression on several horizons before the cutoff to limit seasonal bias,
    using point-in-time features from the start of each. The returned ``bought`` column is the
    actual outcome after the cutoff and is not used in the prediction.
    """
    is_training = F.col("horizons_ago") > 0
    samples, metrics = materialize_measured(
        _build_purchase_features(sales, cutoff, horizon_days, past_horizons),
        rows=F.count_if(is_training),
        buyers=F.count_if(is_training & F.col("bought")),
    )
    if 0 < metrics["buyers"] < metrics["rows"]:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            samples.filter(is_training).select(
                array_to_vector(FEATURES).alias(FEATURES),
                indicator(F.col("bought")).alias(LABEL),
            )
        )
        log_odds = LinearModel(model.intercept, model.coefficients.toArray().tolist())
        probability = 1 / (1 + F.exp(-log_odds.prediction()))
    else:
        probability = F.lit((metrics["buyers"] + 1) / (metrics["rows"] + 2))
    scoring_samples = samples.filter(~is_training)
    return scoring_samples.select(
        "customerkey", "bought", probability.alias("probability")
    )


def estimate_incomes(customers: DataFrame, num_hash_features: int = 32) -> DataFrame:
    """Predict each customer's ``estimated_income`` from age, household, education and occupation.

    The model is linear in log income, so it targets the median income of similar customers.
    Missing numeric features are imputed with the median. Each categorical column is encoded as
    ``num_hash_features`` features by `hash_encode_category`.
    """
    demographics = customers.select(
        "customerkey",
        "yearlyincome",
        F.unix_date("birthdate").alias("birthday"),
        *INCOME_COUNT_FEATURES,
        *INCOME_CATEGORICAL_FEATURES,
    )
    demographics = materialize(demographics.distinct())
    numeric_columns = ("birthday", *INCOME_COUNT_FEATURES)
    labelled = demographics.filter("yearlyincome IS NOT NULL")
    range_exprs = (
        _robust_range(name).alias(name) for name in ("yearlyincome", *numeric_columns)
    )
    ranges = labelled.agg(*range_exprs).first()
    if ranges["yearlyincome"] is None:
        null_estimate = F.lit(None).cast("double").alias("estimated_income")
        return demographics.select("customerkey", "yearlyincome", null_estimate)

    scaled = [
        _robust_scale(name, *ranges[name]) for name in numeric_columns if ranges[name]
    ]
    features = F.array(
        *scaled,
        *(value * value for value in scaled),
        *(
            sign
            for name in INCOME_CATEGORICAL_FEATURES
            for sign in hash_encode_category(name, num_hash_features)
        ),
    )
    low, _, high = (max(income, 0.0) for income in ranges["yearlyincome"])
    label = F.log1p(clip(F.col("yearlyincome").cast("double"), low, high))
    model = fit_robust(labelled.select(features.alias(FEATURES), label.alias(LABEL)))
    estimate = clip(F.expm1(model.prediction()), low, high).alias("estimated_income")
    return demographics.withColumn(FEATURES, features).select(
        "customerkey", "yearlyincome", estimate
    )


def segment_customers(
    customers: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Assign a k-means ``segment`` from standardised income, birth date, children and cars.

    ``squared_distance`` is measured to the segment's centroid. The lowest-cost model of
    ``num_runs`` initialisations is used. Customers missing any of the four features are excluded.
    """
    features = {
        "income": F.col("yearlyincome"),
        "birthday": F.unix_date("birthdate"),
        "children": F.col("totalchildren"),
        "cars": F.col("numbercarsowned"),
    }
    demographics = customers.select(
        "customerkey",
        *(value.cast("double").alias(name) for name, value in features.items()),
    )
    demographics, stats = materialize_measured(
        demographics.dropna().distinct(),
        **{name: F.array(F.avg(name), _stddev_or_null(name)) for name in features},
    )
    if not any(stddev for _, stddev in stats.values()):
        return demographics.select(
            "customerkey",
            F.lit(0).alias("segment"),
            F.lit(0.0).alias("squared_distance"),
        )
    point = F.array(*(_standardise(name, *stats[name]) for name in features))
    points = demographics.select("customerkey", point.alias("point"))
    points = points.withColumn(FEATURES, array_to_vector("point"))
    estimator = KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=5e-3)
    models = [estimator.setSeed(seed).fit(points) for seed in range(num_runs)]
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    coords = [F.col("point")[index] for index in range(len(features))]
    centroids = assignments.groupBy("segment").agg(
        F.array(*map(F.avg, coords)).alias("centre")
    )
    distance = sum(
        (coord - F.col("centre")[index]) ** 2 for index, coord in enumerate(coords)
    )
    # Safe to broadcast: there is one centroid per segment, regardless of the customer count.
    with_centroids = assignments.join(F.broadcast(centroids), "segment")
    return with_centroids.select(
        "customerkey", "segment", distance.alias("squared_distance")
    )


def _build_purchase_features(
    sales: DataFrame, cutoff: date, horizon_days: int, past_horizons: int
) -> DataFrame:
    """Build point-in-time features and the ``bought`` label for each buyer and horizon."""
    order_dates = customer_sales(sales).select("customerkey", "order_date").distinct()
    orders_by_horizon = order_dates.withColumn(
        "horizons_ago", F.explode(F.sequence(F.lit(0), F.lit(past_horizons)))
    )
    order_age = (
        F.datediff(F.lit(cutoff), "order_date") - F.col("horizons_ago") * horizon_days
    )
    prior_order_age = F.when(order_age > 0, order_age)
    history = orders_by_horizon.groupBy("customerkey", "horizons_ago").agg(
        F.min(prior_order_age).alias("recency"),
        F.max(prior_order_age).alias("tenure"),
        F.count(prior_order_age).alias("order_days"),
        F.count_if(prior_order_age <= horizon_days).alias("lately"),
        F.count_if(prior_order_age <= 365).alias("within_year"),
        F.bool_or(order_age.between(1 - horizon_days, 0)).alias("bought"),
    )
    avg_interval = F.col("tenure") / F.col("order_days")
    features = (
        "recency",
        "lately",
        "within_year",
        avg_interval,
        F.col("recency") / avg_interval,
    )
    return history.filter("order_days > 0").select(
        "customerkey",
        "horizons_ago",
        "bought",
        F.array(*map(F.log1p, features)).alias(FEATURES),
    )


def _robust_range(column: str) -> Column:
    """Aggregate a column to an outlier-resistant lower bound, median and upper bound."""
    return F.percentile_approx(F.col(column).cast("double"), [0.01, 0.5, 0.995])


def _robust_scale(column: str, low: float, median: float, high: float) -> Column:
    return (clip(fill_default(column, median), low, high) - median) / max(
        high - low, 1.0
    )


def _stddev_or_null(column: str) -> Column:
    """Aggregate a column to its population standard deviation, or null if it is constant."""
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column))


def _standardise(column: str, mean: float, stddev: float | None) -> Column:
    return (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
