"""Daily case forecasts, adjusted for reporting delays."""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.cases.quality import with_announced_on
from lakeferry.cases.records import DUMP_ORDER, extract_case_records
from lakeferry.functions.dates import as_date
from lakeferry.functions.numbers import lenient_int
from lakeferry.operators.filters import all_filled
from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.scratch import materialize_measured

# Prior weight: a state's growth outweighs overall growth above about this many entries per period.
_GROWTH_PRIOR_ENTRIES = 50

# Fraction of the growth rate expected to carry over from one day to the next.
_GROWTH_DAMPING = 0.95

# Cap the weight of a very late entry so that a few bad dates cannot distort the delay distribution.
_MAX_UNREPORTED_PER_LATE_ENTRY = 5


def forecast_cases(
    dumps: DataFrame,
    as_of: date | None = None,
    horizon_days: int = 14,
    period_days: int = 14,
) -> DataFrame:
    """Forecast daily new cases per state for the ``horizon_days`` after ``as_of``.

    If ``as_of`` is given, later dumps are ignored. It defaults to the latest announcement date.

    Recent days are undercounted because of reporting delays, so each day is weighted by the
    fraction of its entries expected to have arrived. A state's growth is estimated by comparing
    its rates in the current and previous periods, then shrunk toward the overall growth and
    damped over the horizon. ``pending_cases`` estimates the cases announced in the current period
    that have not been reported yet.
    """
    if as_of:
        dumps = dumps.filter(as_date("dumped_at") <= as_of)
    delay_counts, date_metrics = materialize_measured(
        _count_by_reporting_delay(dumps), last_day=F.max("announced_on")
    )
    as_of_date = F.lit(as_of or date_metrics["last_day"]).cast("date")
    age_days = F.datediff(as_of_date, "announced_on")
    delay_cdf = _estimate_delay_cdf(delay_counts, age_days, 2 * period_days)
    effective_days = max(sum(delay_cdf[:period_days]), 1.0)
    prev_effective_days = max(sum(delay_cdf[period_days : 2 * period_days]), 1.0)

    def sum_for_period(measure: str, periods_ago: int) -> Column:
        return F.sum(
            F.when(
                F.floor(age_days / period_days) == periods_ago, F.col(measure)
            ).otherwise(0)
        )

    state_totals, overall_metrics = materialize_measured(
        delay_counts.groupBy("statecode").agg(
            sum_for_period("entries", 0).alias("now"),
            sum_for_period("entries", 1).alias("before"),
            (F.sum("cases") / F.sum("entries")).alias("cases_per_entry"),
        ),
        ratio=(F.sum("now") + 1) / (F.sum("before") + 1),
    )
    prior = _GROWTH_PRIOR_ENTRIES
    growth_ratio = (F.col("now") + prior * (overall_metrics["ratio"] or 1)) / (
        F.col("before") + prior
    )
    daily_growth = (
        F.log(growth_ratio * prev_effective_days / effective_days) / period_days
    )
    daily_cases = F.col("now") / effective_days * F.col("cases_per_entry")
    # The rate is estimated at the period's midpoint, so apply growth from there.
    elapsed_days = F.col("days_ahead") + period_days / 2
    damped_days = (1 - F.pow(F.lit(_GROWTH_DAMPING), elapsed_days)) / (
        1 - _GROWTH_DAMPING
    )
    forecast_grid = state_totals.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    return forecast_grid.select(
        "statecode",
        F.date_add(as_of_date, "days_ahead").alias("forecast_day"),
        "days_ahead",
        (daily_cases * F.exp(daily_growth * damped_days)).alias("forecast_cases"),
        (daily_cases * (period_days - effective_days)).alias("pending_cases"),
    )


def _count_by_reporting_delay(dumps: DataFrame) -> DataFrame:
    """Count entries and cases by state, announcement date and delay in days until first dumped."""
    records = extract_case_records(
        dumps, ["entryid", "statecode", "dateannounced", "numcases"]
    )
    entries = latest_per_key(
        records.filter(all_filled("entryid", "statecode")),
        ["entryid"],
        DUMP_ORDER,
        first_seen=F.min(as_date("dumped_at")),
    )
    counts = entries.groupBy("statecode", "dateannounced", "first_seen").agg(
        F.count("*").alias("record_count"),
        F.sum(F.greatest(lenient_int("numcases"), F.lit(0))).alias("cases"),
    )
    delay_counts = with_announced_on(counts).select(
        "statecode",
        "announced_on",
        F.datediff("first_seen", "announced_on").alias("delay"),
        F.col("record_count").alias("entries"),
        "cases",
    )
    return delay_counts.filter("delay >= 0")


def _estimate_delay_cdf(
    delay_counts: DataFrame, age_days: Column, num_days: int
) -> list[float]:
    """Estimate the fraction of entries reported within 0, 1, 2... days, using all observed delays.

    The data is right-truncated: long delays are not yet observable for recent dates. The
    probability of each delay, given a delay at most that long, is therefore estimated from dates
    old enough to observe it. The CDF is the reverse cumulative product of the complements.
    """
    observed = delay_counts.filter(F.col("delay") <= age_days)
    by_delay = Counter(dict(observed.groupBy("delay").agg(F.sum("entries")).collect()))
    by_age = Counter(dict(observed.groupBy(age_days).agg(F.sum("entries")).collect()))
    num_within_delay = num_too_recent = by_delay.total()
    cdf, cumulative_prob = {}, 1.0
    for delay in sorted({*by_delay, *by_age, *range(num_days)}, reverse=True):
        cdf[delay] = cumulative_prob
        num_too_recent -= by_age[delay]
        num_at_risk = max(
            num_within_delay - num_too_recent,
            num_within_delay / _MAX_UNREPORTED_PER_LATE_ENTRY,
            1,
        )
        cumulative_prob *= 1 - by_delay[delay] / num_at_risk
        num_within_delay -= by_delay[delay]
    return [cdf[delay] for delay in range(num_days)]
