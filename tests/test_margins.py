"""Test that margins use the cost as of each order date without repeatedly shuffling daily rows."""

import random
import re
from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from lakeferry import schemas
from lakeferry.plans.scratch import materialize
from lakeferry.products.queries import product_margin_as_of
from lakeferry.products.sql import MONTHLY_MARGINS
from lakeferry.products.versions import monthly_margins
from lakeferry.sources.tables import table_path
from tests.building import make_sale, table
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan

DAYS = [int(f"{date(2020, 1, 1) + timedelta(day):%Y%m%d}") for day in range(366)]

parametrize_density = pytest.mark.parametrize(
    "copies", [1, 10], ids=["sparse", "dense"]
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_product_version(product_key, alternate_key, cost, start, end=None):
    start, end = (
        timestamp and datetime.fromisoformat(timestamp) for timestamp in (start, end)
    )
    key_fields = {"productkey": product_key, "productalternatekey": alternate_key}
    return key_fields | {"standardcost": cost, "startdate": start, "enddate": end}


@parametrize_density
def test_only_months_with_cost_changes_keep_daily_grain(spark, copies):
    sales = [
        make_sale("a", day, productkey=key) for key in range(5) for day in DAYS
    ] * copies
    versions = [
        make_product_version(key, f"p{key}", 2, "2019-06-10", "2020-12-20")
        for key in range(5)
    ]
    with mock.patch(
        "lakeferry.products.versions.materialize", wraps=materialize
    ) as materialize_spy:
        monthly_margins(
            table(spark, schemas.SALES, sales), table(spark, schemas.PRODUCT, versions)
        )
    (totals_df,) = materialize_spy.call_args.args
    assert totals_df.count() == 5 * (11 + 31)
    preaggregated_by_day = re.search(
        r"hashpartitioning\(productkey.*order_date", get_physical_plan(totals_df)
    )
    assert bool(preaggregated_by_day) == (copies > 1)
    assert preaggregated_by_day or "ShuffledHashJoin" in get_physical_plan(totals_df)


@parametrize_density
def test_margins_match_sql_with_version_overlaps_gaps_and_skew(spark, tmp_path, copies):
    rng = random.Random(1)
    boundaries = ["01", "01 18:00", "15", "15 06:00", "29", "30 23:59"]
    timestamps = [None, "2019-03-03", "2020-02-29", "2020-03-31", "9999-12-31"]
    timestamps += [
        f"2020-{month:02}-{boundary}" for month in (4, 6, 9) for boundary in boundaries
    ]
    alternate_keys = ["hot"] * 10 + [f"p{index}" for index in range(40)] + ["", None]
    versions = [
        make_product_version(
            key,
            rng.choice(alternate_keys),
            key if key % 9 else None,
            *rng.choices(timestamps, k=2),
        )
        for key in range(150)
    ]
    product_keys = [1] * 40 + [None, *range(160)]
    sales = [
        make_sale(
            "a", day, index % 7 or None, productkey=key, orderquantity=index % 5 or None
        )
        for index, day in enumerate(DAYS)
        if day // 100 not in (202002, 202003, 202009)
        for key in rng.sample(product_keys, 8)
    ]
    for name, rows in {
        "stg_product": versions,
        "fact_internet_sales": sales * copies,
    }.items():
        table(spark, schemas.RAW_TABLES[name], rows).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert_matches_sql(
        product_margin_as_of(spark, str(tmp_path)), str(tmp_path), MONTHLY_MARGINS
    )


@parametrize_density
def test_margins_count_duplicate_versions_and_drop_unmatched_keys_and_invalid_dates(
    spark, copies
):
    versions = [make_product_version(1, "twice", 3, "2020-01-10")] * 2 + [
        make_product_version(2, "undated", 3, None),
        make_product_version(3, None, 3, "2020-01-10"),
        make_product_version(None, "keyless", 3, "2020-01-10"),
    ]
    sales = [make_sale("a", 20200705, 5, productkey=key) for key in (1, 2, 3, 4, None)]
    sales += [make_sale("b", day) for day in (None, 20200230)]
    margins_df = monthly_margins(
        table(spark, schemas.SALES, sales * copies),
        table(spark, schemas.PRODUCT, versions),
    )
    base_totals = {"twice": (2, 0, 10, 6, 4), "undated": (1, 1, 5, 0, 5)}
    assert_rows_equal(
        margins_df,
        [
            ("202007", name, *(n * copies for n in base_totals[name]))
            for name in base_totals
        ],
    )


def test_margins_are_empty_when_either_input_is_empty(spark):
    sales_df = table(spark, schemas.SALES, [make_sale("a", 20200705)])
    products_df = table(
        spark, schemas.PRODUCT, [make_product_version(1, "p", 3, "2020-01-10")]
    )
    assert_rows_equal(monthly_margins(sales_df.limit(0), products_df), [])
    assert_rows_equal(monthly_margins(sales_df, products_df.limit(0)), [])
