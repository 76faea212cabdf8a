"""Test sketches against exact results, and models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.cases.forecast import forecast_cases
from lakeferry.cases.queries import case_count_forecast
from lakeferry.customers import queries as customers
from lakeferry.customers.matching import find_fuzzy_matches
from lakeferry.customers.models import (
    estimate_incomes,
    predict_repurchase_probability,
    segment_customers,
)
from lakeferry.functions.sql import DATED_SALES, number, parse_timestamp_ntz
from lakeferry.products.queries import product_recommendations
from lakeferry.products.recommendations import _find_unpurchased_ranks, recommend
from lakeferry.sales import queries as sales
from lakeferry.sources.tables import read_table
from lakeferry.trips import queries as trips
from lakeferry.trips.models import forecast_demand, predict_fares
from tests.building import customer, dump, make_sale, table
from tests.comparing import (
    query_duckdb,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)


def test_buyer_estimates_are_within_five_percent(spark, medium_tables):
    exact_counts = query_duckdb(
        medium_tables,
        f"""SELECT period, territory, count(DISTINCT customerkey)
            FROM (SELECT *, unnest([month_key, left(month_key, 4), 'All']) AS period
                  FROM {DATED_SALES} WHERE customerkey IS NOT NULL),
                 unnest([coalesce(salesterritorykey::VARCHAR, 'Unknown'), 'All']) t(territory)
            GROUP BY ALL""",
    )
    result_df = sales.approx_distinct_buyers(spark, medium_tables)
    estimates = {row[:2]: row[2] for row in collect_rows(result_df)}
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_hot_key_detection_finds_all_hot_keys_and_no_cold_keys(spark, medium_tables):
    reported = sales.approx_hot_sales_keys(spark, medium_tables).collect()
    for column in ("customerkey", "productkey"):
        keys = query_duckdb(medium_tables, f"SELECT {column} FROM fact_internet_sales")
        exact_counts, half_percent = (
            Counter(key for (key,) in keys if key is not None),
            len(keys) / 200,
        )
        hot_keys = {row.key_value: row for row in reported if row.column_name == column}
        assert {
            key for key, count in exact_counts.items() if count >= 2 * half_percent
        } <= set(hot_keys)
        for key, row in hot_keys.items():
            assert (
                exact_counts[key]
                >= half_percent
                >= abs(row.estimated_rows - exact_counts[key])
            )
            assert row.total_rows == len(keys)


def test_percentile_estimates_are_within_rank_error_bound(spark, medium_tables):
    groups = query_duckdb(
        medium_tables,
        f"""SELECT vendorid, name, list_sort(list(n)) FROM (
                SELECT *, {number("cell")} AS n FROM taxi_trips
                UNPIVOT (cell FOR name IN (trip_distance, fare_amount, tip_amount, total_amount))
            ) WHERE vendorid <> '' AND n IS NOT NULL GROUP BY ALL""",
    )
    sorted_values = {group[:2]: group[2] for group in groups}
    estimates = collect_rows(trips.approx_trip_quantiles(spark, medium_tables))
    assert len(estimates) == 6 * len(sorted_values)
    for vendor, column, percentile, count, estimate in estimates:
        values = sorted_values[vendor, column]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - count / 200 - 1
            <= count * percentile / 100
            <= max_rank + count / 200 + 1
        )


def test_fare_model_beats_median_baseline_on_holdout(spark, medium_tables):
    predictions = trips.trip_fare_model(spark, medium_tables).toPandas()
    assert predictions.pickup_datetime.min() >= datetime(2020, 7, 1)
    assert (
        np.isfinite(predictions.predicted_fare).all()
        and predictions.predicted_fare.min() >= 0
    )
    mae = (predictions.predicted_fare - predictions.fare_amount).abs().mean()
    assert (
        mae
        < 0.3
        * (predictions.fare_amount.median() - predictions.fare_amount).abs().mean()
    )


@pytest.mark.parametrize(("earlier_trips", "expected"), [(0, None), (1, 10.0)])
def test_fare_model_handles_little_or_no_training_data(spark, earlier_trips, expected):
    def make_trip(day):
        times = {
            "pickup_datetime": f"{day} 10:00:00",
            "dropoff_datetime": f"{day} 10:10:00",
        }
        return times | {"trip_distance": "2", "fare_amount": "10"}

    rows = [make_trip("2020-06-01")] * earlier_trips + [make_trip("2020-07-01")]
    predictions_df = predict_fares(
        table(spark, schemas.TRIP, rows), datetime(2020, 7, 1)
    )
    assert_rows_equal(predictions_df.select("predicted_fare"), [(expected,)])


def test_fare_model_learns_tariff_per_rate_code(spark):
    def make_trip(day, code, miles):
        end = f"{day} 10:{5 * miles:02}:00"
        times = {"pickup_datetime": f"{day} 10:00:00", "dropoff_datetime": end}
        fare = str(10 + code * miles)
        return times | {
            "ratecodeid": str(code),
            "trip_distance": str(miles),
            "fare_amount": fare,
        }

    rows = [
        make_trip("2020-06-01", code, miles)
        for code in range(15)
        for miles in (1, 2, 4, 8)
    ]
    rows += [make_trip("2020-07-01", code, 3) for code in range(15)]
    predictions = predict_fares(
        table(spark, schemas.TRIP, rows), datetime(2020, 7, 1)
    ).toPandas()
    assert list(predictions.predicted_fare) == pytest.approx(
        list(predictions.fare_amount), abs=0.5
    )


def test_demand_forecast_beats_zone_mean_baseline(spark, medium_tables):
    start = datetime(2020, 5, 1)
    cutoff = datetime(2020, 7, 25)
    pickups = query_duckdb(
        medium_tables,
        f"""SELECT pulocationid, date_trunc('hour', {parse_timestamp_ntz("pickup_datetime")}) AS hour
            FROM taxi_trips WHERE pulocationid <> '' AND hour IS NOT NULL""",
    )
    hourly_counts = Counter(pickups)
    train_counts = Counter(zone for zone, hour in pickups if start <= hour < cutoff)
    forecast_rows = collect_rows(trips.trip_demand_forecast(spark, medium_tables))
    zone_hours = [
        (zone, cutoff + timedelta(hours=hour))
        for zone in train_counts
        for hour in range(168)
    ]
    assert sorted(row[:3] for row in forecast_rows) == sorted(
        (*key, hourly_counts[key]) for key in zone_hours
    )
    assert min(forecast for *_, forecast in forecast_rows) >= 0
    squared_error = sum(
        (forecast - actual) ** 2 for _, _, actual, forecast in forecast_rows
    )
    assert squared_error < sum(
        (train_counts[zone] / 2040 - actual) ** 2
        for zone, _, actual, _ in forecast_rows
    )

    train_df = read_table(spark, medium_tables, "taxi_trips").where(
        f"pickup_datetime < '{cutoff}'"
    )
    train_only_forecast_df = forecast_demand(train_df, start, cutoff).drop(
        "actual_trips"
    )
    assert_rows_equal(
        train_only_forecast_df,
        [(zone, hour, forecast) for zone, hour, _, forecast in forecast_rows],
    )


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, medium_tables):
    predictions = customers.customer_repurchase_model(spark, medium_tables).toPandas()
    probabilities = predictions.probability.to_numpy()
    positive_scores = probabilities[predictions.bought]
    negative_scores = probabilities[~predictions.bought]
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
    assert predictions.probability.mean() == pytest.approx(
        predictions.bought.mean(), abs=0.15
    )

    sales_df = read_table(spark, medium_tables, "fact_internet_sales")
    train_df = sales_df.where("orderdatekey < 20201001")
    train_only_scores = dict(
        collect_rows(
            predict_repurchase_probability(train_df, date(2020, 10, 1)).drop("bought")
        )
    )
    assert train_only_scores == pytest.approx(
        dict(zip(predictions.customerkey, predictions.probability)), abs=1e-6
    )


def test_repurchase_probability_defaults_to_half_without_training_data(spark):
    sales_df = table(
        spark, schemas.SALES, [make_sale("a", 20200930), make_sale("b", 20201231)]
    )
    assert_rows_equal(
        predict_repurchase_probability(sales_df, date(2020, 10, 1)), [(1, True, 0.5)]
    )


def test_income_model_beats_median_baseline_on_holdout(spark, medium_tables):
    customers_df = read_table(spark, medium_tables, "stg_customer")
    is_holdout = F.xxhash64("customerkey") < 0
    masked_df = customers_df.withColumn(
        "yearlyincome", F.when(~is_holdout, F.col("yearlyincome"))
    )
    labels_df = customers_df.where(is_holdout).select(
        "customerkey", F.col("yearlyincome").cast("double")
    )
    predictions = (
        estimate_incomes(masked_df)
        .drop("yearlyincome")
        .join(labels_df, "customerkey")
        .toPandas()
    )
    assert (
        predictions.estimated_income.notna().all()
        and predictions.estimated_income.min() >= 0
    )
    mae = (predictions.estimated_income - predictions.yearlyincome).abs().mean()
    assert (
        mae
        < 0.6
        * (predictions.yearlyincome.median() - predictions.yearlyincome).abs().mean()
    )


def test_income_model_learns_income_per_occupation(spark):
    incomes = {f"trade {index}": 20_000 + 3_000 * index for index in range(20)}
    samples = enumerate(list(incomes.items()) * 10)
    rows = [
        customer(key, englishoccupation=occupation, yearlyincome=income)
        for key, (occupation, income) in samples
    ]
    predictions = estimate_incomes(table(spark, schemas.CUSTOMER, rows)).toPandas()
    actual_incomes = list(predictions.yearlyincome.astype(float))
    assert list(predictions.estimated_income) == pytest.approx(actual_incomes, rel=0.03)


@pytest.mark.parametrize(("known", "expected"), [(None, None), (-1, 0.0), (500, 500.0)])
def test_income_model_handles_little_or_no_training_data(spark, known, expected):
    rows = [{"customerkey": 1, "yearlyincome": known}, {"customerkey": 2}]
    predictions_df = estimate_incomes(table(spark, schemas.CUSTOMER, rows))
    assert_rows_equal(predictions_df.select("estimated_income"), [(expected,)] * 2)


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, medium_tables
):
    features = query_duckdb(
        medium_tables,
        """SELECT * FROM (
               SELECT DISTINCT customerkey, yearlyincome, epoch(birthdate), totalchildren,
                      numbercarsowned FROM stg_customer
           ) WHERE COLUMNS(*) IS NOT NULL ORDER BY 1""",
    )
    points = np.array(features, dtype=float)[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result = (
        customers.customer_segments(spark, medium_tables)
        .toPandas()
        .sort_values("customerkey")
    )
    labels = result.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[range(len(points)), labels]
    assert result.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert result.squared_distance.mean() <= 1.6


def test_customers_with_identical_features_share_one_segment(spark):
    features = {"birthdate": date(1990, 1, 1), "totalchildren": 0, "numbercarsowned": 1}
    rows = [customer(1, **features), customer(2, **features), customer(3)]
    assert_rows_equal(
        segment_customers(table(spark, schemas.CUSTOMER, rows)),
        [(1, 0, 0.0), (2, 0, 0.0)],
    )


def test_recommendations_beat_bestseller_baseline(spark, medium_tables):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for key, product, is_holdout in query_duckdb(
        medium_tables,
        f"""SELECT customerkey, productalternatekey, month_key >= '202010'
            FROM {DATED_SALES} JOIN stg_product USING (productkey)
            WHERE customerkey IS NOT NULL AND productalternatekey IS NOT NULL""",
    ):
        (holdout_purchases if is_holdout else train_purchases)[key].add(product)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = defaultdict(dict)
    for key, rank, product in collect_rows(
        product_recommendations(spark, medium_tables)
    ):
        recommendations[key][rank] = product

    hits = bestseller_hits = 0
    for key, purchased in train_purchases.items():
        eligible = [product for product in bestsellers if product not in purchased]
        recommended = set(recommendations[key].values())
        assert recommended <= set(eligible) and len(recommended) == min(
            5, len(eligible)
        )
        assert sorted(recommendations[key]) == list(range(1, len(recommended) + 1))
        hits += len(recommended & holdout_purchases[key])
        bestseller_hits += len(set(eligible[:5]) & holdout_purchases[key])
    assert hits >= 1.5 * bestseller_hits


def test_recommendations_cover_all_unpurchased_products_in_small_catalog(spark):
    history = [(1, product) for product in "abc"] + [(2, "a"), (2, "a"), (3, "d")]
    recommendations_df = recommend(
        table(spark, "customerkey bigint, productalternatekey string", history)
    )
    expected = [(1, "d"), (2, "b"), (2, "c"), (2, "d"), (3, "a"), (3, "b"), (3, "c")]
    assert_rows_equal(recommendations_df.drop("rec_rank"), expected)


def test_basket_recommendations_avoid_window_and_match_row_based_results(
    spark, as_if_large
):
    rng = random.Random(4)
    history = [(0, product) for product in "abcdefghijklmn"] + [
        (key, product)
        for key in range(1, 40)
        for product in rng.choices("abcdefghijklmnop"[key % 3 * 5 :][:6], k=1 + key % 7)
    ]
    history = table(spark, "customerkey bigint, productalternatekey string", history)
    basket_result_df = recommend(history, passes=1)
    assert "Window" not in get_physical_plan(basket_result_df)
    expected = collect_rows(basket_result_df)
    for basket_size in (0, 3):
        assert_rows_equal(
            recommend(history, passes=1, basket_size=basket_size), expected
        )


def test_empty_purchase_history_yields_no_recommendations(spark):
    assert_rows_equal(
        recommend(table(spark, "customerkey bigint, productalternatekey string", [])),
        [],
    )


def test_unpurchased_ranks_are_bounded_when_nearly_all_products_are_purchased(spark):
    customer_df = spark.range(1).selectExpr("1 AS customerkey", "0 AS taste")
    ranks_df = spark.range(1, 200_001).where("id NOT IN (7, 65536)")
    purchased_df = ranks_df.selectExpr("1 AS customerkey", "0 AS taste", "id AS place")
    unpurchased_df = _find_unpurchased_ranks(purchased_df, customer_df, 3).select(
        "place"
    )
    assert_rows_equal(unpurchased_df, list(zip([7, 65_536, 200_001, 200_002, 200_003])))


def test_fuzzy_matching_tolerates_typos_and_excludes_shared_contacts(spark):
    base_customer = {
        "firstname": "Marta",
        "lastname": "Velkova",
        "birthdate": date(1980, 3, 12),
        "addressline1": "12 Elm Road",
    }
    likely_matches = [
        {"lastname": "Velkvoa"},
        {"firstname": " MÁRTA", "addressline1": "12, elm road"},
        {"firstname": "Velkova", "lastname": "Marta"},
        {"birthdate": date(1980, 3, 13)},
        {"addressline1": "12 Elm Rod"},
        {"addressline1": "12 Elm Rod", "lastname": "Velkov"},
    ]
    non_matches = [
        {"emailaddress": "M@x.example"},
        {"firstname": "Pavel"},
        {"firstname": "Martha", "birthdate": date(1981, 3, 12)},
    ]
    possible_matches = [
        {"addressline1": None},
        {"addressline1": "9 Oak Road", "lastname": "Velkowa"},
    ]
    variants = [
        {"emailaddress": "m@x.example"},
        *likely_matches,
        *possible_matches,
        *non_matches,
    ]
    rows = [
        customer(key, **base_customer | variant) for key, variant in enumerate(variants)
    ]
    distances = [(2, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1), (1, 0, 1)]
    expected = [
        (key, 0, "likely", *distance) for key, distance in enumerate(distances, start=1)
    ]
    expected += [(7, 0, "possible", 0, 0, None), (8, 0, "possible", 1, 0, 5)]
    assert_rows_equal(
        find_fuzzy_matches(table(spark, schemas.CUSTOMER, rows * 2)), expected
    )


def test_sample_fuzzy_matches_have_low_edit_distance(spark, medium_tables):
    matches = customers.customer_fuzzy_matching(spark, medium_tables).toPandas()
    assert not matches.duplicated(["customerkey", "matched_key"]).any()
    assert (matches.matched_key < matches.customerkey).all()
    likely_matches = matches[matches.confidence == "likely"]
    assert len(likely_matches) > 0 and likely_matches.customerkey.is_unique
    assert likely_matches.filter(like="distance").sum(axis=1).median() <= 2


def test_case_forecast_corrects_for_reporting_delay(spark):
    # Synthetic epidemic: one state is steady at 20 cases a day, the other doubles every four weeks.
    rng = random.Random(6)
    start = date(2020, 3, 1)
    as_of = date(2020, 6, 8)
    rates = {"steady": lambda day: 20, "rising": lambda day: 5 * 2 ** (day / 28)}
    reports = defaultdict(list)
    for state, rate in rates.items():
        for day in range(120):
            announced = start + timedelta(day)
            for case in range(round(rate(day))):
                entry = {
                    "entryid": f"{state}/{day}/{case}",
                    "statecode": state,
                    "numcases": "1",
                }
                report_date = announced + timedelta(rng.randrange(15))
                reports[report_date].append(
                    entry | {"dateannounced": f"{announced:%m/%d/%Y}"}
                )
    entry_without_state = {"entryid": "?"}
    dumps = [
        dump(str(day), str(day), *entries, entry_without_state)
        for day, entries in reports.items()
    ]
    forecast_rows = forecast_cases(
        table(spark, schemas.CASE_DUMP, dumps), as_of=as_of
    ).collect()
    assert len(forecast_rows) == 2 * 14
    for row in forecast_rows:
        actual = rates[row.statecode]((row.forecast_day - start).days)
        assert row.forecast_cases == pytest.approx(actual, rel=0.25)


def test_reports_delayed_by_months_count_as_pending(spark):
    # Synthetic epidemic: two cases a day, one of which is reported 60 days late.
    start = date(2020, 1, 1)
    reports = defaultdict(list)
    for day in range(150):
        for delay in (0, 60):
            entry = {"entryid": f"{day}/{delay}", "statecode": "a", "numcases": "1"}
            announced = {"dateannounced": f"{start + timedelta(day):%m/%d/%Y}"}
            reports[start + timedelta(day + delay)].append(entry | announced)
    dumps = [dump(str(day), str(day), *entries) for day, entries in reports.items()]
    forecast_df = forecast_cases(
        table(spark, schemas.CASE_DUMP, dumps), start + timedelta(149)
    )
    assert_rows_equal(
        forecast_df.select("forecast_cases", "pending_cases"), [(2.0, 14.0)] * 14
    )


def test_case_forecast_covers_two_weeks_for_every_state(spark, small_tables):
    forecast = case_count_forecast(spark, small_tables).toPandas()
    assert (forecast.groupby("statecode").forecast_day.nunique() == 14).all()
    assert (
        np.isfinite(forecast.forecast_cases).all()
        and forecast.forecast_cases.min() >= 0
    )
