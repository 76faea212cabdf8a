"""SCD Type 2 product history. The alternate key identifies a product, ``productkey`` a version."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import as_date, to_month_key
from lakeferry.functions.numbers import fill_default, money_sum
from lakeferry.operators.joins import join_covered_dates, skew_join
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize
from lakeferry.sales.facts import dated_sales

PRODUCT = "productalternatekey"


def filter_identified_versions(products: DataFrame) -> DataFrame:
    """Return the product versions with a non-null alternate key."""
    return products.filter(F.col(PRODUCT).isNotNull())


def audit_versions(products: DataFrame) -> DataFrame:
    """Return versions with a ``finding``: ``no_start``, ``empty``, ``overlap`` or ``gap``.

    Overlaps and gaps are detected by comparing a version's start with ``covered_until``: the
    latest end date of the preceding valid versions, or null if any of them is open-ended.
    """
    start, end = F.col("startdate"), F.col("enddate")
    versions = filter_identified_versions(products).select(
        "productkey", PRODUCT, start, end
    )
    versions = versions.withColumn(
        "finding", F.when(start.isNull(), "no_start").when(end <= start, "empty")
    )
    end_bound = F.struct(end.isNull().alias("open"), end)
    valid_versions = with_running_aggregates(
        versions.filter("finding IS NULL"),
        [PRODUCT],
        ["startdate", "productkey"],
        {"earlier": (F.max, end_bound)},
    )
    covered_until = F.col("earlier.enddate")
    overlaps = F.col("earlier.open") | (covered_until > start)
    finding = F.when(overlaps, "overlap").when(covered_until < start, "gap")
    continuity_checks = valid_versions.select(
        "productkey",
        PRODUCT,
        finding.alias("finding"),
        covered_until.alias("covered_until"),
    )
    row_checks = versions.select("productkey", PRODUCT, "finding")
    return continuity_checks.unionByName(row_checks, allowMissingColumns=True).filter(
        "finding IS NOT NULL"
    )


def monthly_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, cost and margin per month and product, using the cost as of the order date.

    The cost comes from the latest product version effective on that date, which may differ from
    the version sold. Rows with no effective cost or no quantity count as ``uncosted_rows``.

    A product's cost can only change in a month in which one of its versions starts or ends. These
    change months are costed daily; all others use the closing cost of the previous change month.
    """
    versions = filter_identified_versions(products)
    dated = dated_sales(sales)
    sales_months, is_dense = _months_and_density(dated)
    changes = materialize(_find_version_change_months(versions, sales_months))
    joined = _join_versions(dated, _with_closing_costs(versions, changes), is_dense)
    totals = materialize(_period_totals(joined))

    monthly = totals.filter("order_date IS NULL")
    daily = totals.filter("order_date IS NOT NULL")
    unchanged_months = _apply_unit_cost(monthly, F.col("closing_cost"))
    daily_costs = _apply_unit_cost(
        daily.join(changes, [PRODUCT, "order_month"]), _cost_on(F.col("order_date"))
    )
    changed_months = daily_costs.groupBy(PRODUCT, "order_month").agg(
        money_sum("total_sales").alias("total_sales"),
        *_sum_columns("row_count", "uncosted_rows", "total_cost"),
    )
    return unchanged_months.unionByName(changed_months).select(
        to_month_key("order_month").alias("month_key"),
        PRODUCT,
        "row_count",
        "uncosted_rows",
        "total_sales",
        "total_cost",
        (F.col("total_sales") - F.col("total_cost")).alias("margin"),
    )


def _months_and_density(sales: DataFrame) -> tuple[list[date], bool]:
    """Return the months with sales and whether grouping by version and day would halve the rows."""
    counts = sales.groupBy("order_month").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.struct("productkey", "order_date")).alias("days"),
    )
    months = counts.collect()
    row_count = sum(row.rows for row in months)
    group_count = sum(row.days for row in months)
    return [row.order_month for row in months], row_count >= 2 * group_count


def _find_version_change_months(
    versions: DataFrame, sales_months: list[date]
) -> DataFrame:
    """Return each product's months in which a version starts or ends, with their `_cost_spans`.

    Consecutive months without sales map to the last of them, as only its closing cost is needed.
    """
    bounds = F.array(
        *(F.trunc(as_date(name), "month") for name in ("startdate", "enddate"))
    )
    bound = F.col("bound")
    month_array = F.lit(sales_months).cast("array<date>")
    next_sales_month = F.array_min(
        F.filter(month_array, lambda sales_month: sales_month >= bound)
    )
    month = F.when(F.array_contains(month_array, bound), bound).otherwise(
        F.add_months(next_sales_month, -1)
    )
    months = (
        versions.withColumn("bound", F.explode(bounds))
        .select(PRODUCT, month.alias("order_month"))
        .dropna()
    )
    return months.distinct().join(
        _cost_spans(versions, months), [PRODUCT, "order_month"], "left"
    )


def _with_closing_costs(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each version's keys and a ``closing_costs`` map of change month to month-end cost.

    The map has at most one entry per month, regardless of how many versions the product has.
    """
    entries = F.collect_list(
        F.struct("order_month", _cost_on(F.last_day("order_month")))
    )
    costs = changes.groupBy(PRODUCT).agg(
        F.map_from_entries(entries).alias("closing_costs")
    )
    return skew_join(versions.select("productkey", PRODUCT), costs, [PRODUCT], "left")


def _join_versions(sales: DataFrame, versions: DataFrame, is_dense: bool) -> DataFrame:
    """Join the sales measures to the product version sold.

    Pre-aggregating by version and day takes two shuffles (aggregation and join), so it is only
    worthwhile when ``is_dense`` is true. Otherwise a shuffle hash join needs one shuffle and no
    sort, and each task holds only its own partition of the versions in memory.
    """
    measures = {
        "row_count": F.lit(1),
        "rows_with_quantity": F.col("orderquantity").isNotNull().cast("int"),
        "quantity": F.col("orderquantity"),
        "amount": F.col("salesamount"),
    }
    if is_dense:
        daily = sales.withColumns(measures).groupBy(
            "productkey", "order_month", "order_date"
        )
        return daily.agg(*_sum_columns(*measures)).join(versions, "productkey")
    return skew_join(sales, versions.hint("shuffle_hash"), ["productkey"]).withColumns(
        measures
    )


def _period_totals(sales: DataFrame) -> DataFrame:
    """Aggregate each product's sales by day in change months, and by month otherwise.

    Monthly rows have a null ``order_date`` and the ``closing_cost`` of the previous change month.
    """
    month = F.col("order_month")
    last_change = F.array_max(
        F.filter(F.map_keys("closing_costs"), lambda key: key <= month)
    )
    periods = sales.withColumn("last_change", last_change).groupBy(
        PRODUCT,
        month,
        F.when(F.col("last_change") == month, F.col("order_date")).alias("order_date"),
        F.try_element_at("closing_costs", F.col("last_change")).alias("closing_cost"),
    )
    return periods.agg(
        money_sum(fill_default("amount", 0)).alias("total_sales"),
        *_sum_columns("row_count", "rows_with_quantity", "quantity"),
    )


def _apply_unit_cost(totals: DataFrame, unit_cost: Column) -> DataFrame:
    costed_rows = F.when(unit_cost.isNotNull(), F.col("rows_with_quantity"))
    return totals.select(
        PRODUCT,
        "order_month",
        "row_count",
        (F.col("row_count") - fill_default(costed_rows, 0)).alias("uncosted_rows"),
        "total_sales",
        fill_default(F.col("quantity") * unit_cost, 0).alias("total_cost"),
    )


def _cost_on(day: Column) -> Column:
    effective_span = F.array_max(
        F.filter("spans", lambda span: day.between(span["first"], span["last"]))
    )
    return effective_span["standardcost"]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _cost_spans(versions: DataFrame, months: DataFrame) -> DataFrame:
    """Collect the versions' effective date ranges and costs into ``spans`` per product and month.

    Spans compare by version recency, and identical date ranges are deduplicated to the latest
    version. A month has at most 496 distinct ranges, so the array stays small regardless of how
    many versions a product has.
    """
    start = as_date("startdate")
    end = as_date("enddate")
    overlapping = join_covered_dates(
        versions.select(PRODUCT, "productkey", "startdate", "enddate", "standardcost"),
        months,
        PRODUCT,
        "order_month",
        lambda month: (start <= F.last_day(month)) & (end.isNull() | (end > month)),
    )
    bounds = {
        "first": F.greatest(start, "order_month"),
        "last": F.least(end - 1, F.last_day("order_month")),
    }
    order_by = ["startdate", "productkey"]
    latest = latest_per_key(
        overlapping.withColumns(bounds), [PRODUCT, "order_month", *bounds], order_by
    )
    span = F.struct(*order_by, "standardcost", *bounds)
    return latest.groupBy(PRODUCT, "order_month").agg(
        F.collect_list(span).alias("spans")
    )
