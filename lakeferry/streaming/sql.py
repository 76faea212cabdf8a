"""Expected final results of the streaming queries, as DuckDB SQL over the raw tables."""

from lakeferry.cases.sql import CURATED_COLUMNS, DUMP_RECORDS
from lakeferry.customers.sql import CUSTOMERS_AFTER_CHANGES
from lakeferry.functions.sql import (
    FULL_NAME,
    MONTH_KEY,
    SALARY_BUCKET,
    ascii_lower,
    money_sum,
)
from lakeferry.sales.sql import CUSTOMERS, QUALIFYING_PREDICATE, TOTAL_SALES
from lakeferry.trips.sql import TIMED_CLEAN_TRIPS

QUALIFYING_MONTHLY_SALES = f"""
SELECT {MONTH_KEY} AS month_key, customerkey, {FULL_NAME} AS full_name, count(*) AS row_count,
       {TOTAL_SALES}
FROM fact_internet_sales JOIN {CUSTOMERS} USING (customerkey)
WHERE {QUALIFYING_PREDICATE} GROUP BY ALL
"""

DISTINCT_DELIVERIES = "SELECT DISTINCT * FROM fact_internet_sales"

SALARY_BAND_TOTALS = f"""
SELECT {SALARY_BUCKET} AS salary_bucket, geographykey, count(*) AS customer_count,
       {money_sum("yearlyincome")} AS total_income
FROM {CUSTOMERS_AFTER_CHANGES} GROUP BY ALL
"""

CURATED_DUMP_RECORDS = (
    f"SELECT file_name, record_no, {CURATED_COLUMNS} FROM {DUMP_RECORDS}"
)

STATUS_CHANGES = f"""
WITH reports AS (
    SELECT entryid, {ascii_lower("trim(currentstatus, ' ')")} AS new_status, dumped_at,
           row_number() OVER (ORDER BY dumped_at, file_name, record_no) AS place
    FROM {DUMP_RECORDS} WHERE entryid <> '' AND new_status <> ''
)
SELECT entryid, CAST(row_number() OVER (PARTITION BY entryid ORDER BY place) AS INT) AS change_no,
       old_status, new_status, dumped_at
FROM (
    SELECT *, lag(new_status) OVER (PARTITION BY entryid ORDER BY place) AS old_status FROM reports
)
WHERE old_status IS DISTINCT FROM new_status
"""

ZONE_WINDOWS = f"""
SELECT window_start, pickuplocationid, count(*) AS trip_count, sum(distance) AS total_distance
FROM (
    SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup) AS half_hour FROM {TIMED_CLEAN_TRIPS})
)
GROUP BY ALL
"""

PAGE_VERSIONS = """
SELECT url, status_code, sha256(body) AS digest, body FROM case_api_responses
WHERE status_code < 400
  AND json_type(CASE WHEN json_valid(body) THEN body END, '$.raw_data') = 'ARRAY'
QUALIFY body IS DISTINCT FROM lag(body) OVER (PARTITION BY url ORDER BY fetched_at, response_id)
"""
