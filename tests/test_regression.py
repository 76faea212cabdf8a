"""Tests for outlier handling and caching in robust regression."""

import pytest
from pyspark.ml.regression import LinearRegression

from lakeferry.operators.regression import fit_robust
from tests.comparing import get_physical_plan


def test_fit_robust_ignores_outlier_label_without_caching_features(spark, monkeypatch):
    plans, original_fit = [], LinearRegression.fit

    def capture_plan_and_fit(estimator, df):
        plans.append(get_physical_plan(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(LinearRegression, "fit", capture_plan_and_fit)
    training_df = spark.range(200).selectExpr(
        "array(double(id), double(id % 7)) AS features",
        "double(if(id = 50, 5000, 3 + 2 * id - id % 7)) AS label",
    )
    model = fit_robust(training_df)
    assert [model.intercept, *model.coefficients] == pytest.approx([3, 2, -1], abs=0.05)
    assert len(plans) == 3 and not any("InMemoryRelation" in plan for plan in plans)
