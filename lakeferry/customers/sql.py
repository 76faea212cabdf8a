"""Reference DuckDB SQL that computes the customer queries' expected results from the raw tables."""

from lakeferry.dimensions.sql import CUSTOMER_COLUMNS
from lakeferry.functions.sql import DATED_SALES, ascii_lower, money_sum

CUSTOMERS_AFTER_CHANGES = """(
    SELECT DISTINCT * FROM stg_customer ANTI JOIN stg_customer_updates USING (customerkey)
    UNION ALL
    SELECT * EXCLUDE (changeid, changedat, changetype) FROM stg_customer_updates
    QUALIFY changetype <> 'D'
        AND row_number() OVER (PARTITION BY customerkey ORDER BY changedat DESC, changeid DESC) = 1
)"""

CURRENT_CUSTOMERS = f"SELECT {CUSTOMER_COLUMNS} FROM {CUSTOMERS_AFTER_CHANGES}"

CUSTOMER_VERSIONS = """
WITH feed AS (
    SELECT DISTINCT *, 'I' AS changetype FROM stg_customer
    UNION ALL BY NAME
    SELECT * FROM stg_customer_updates
    QUALIFY row_number() OVER (PARTITION BY customerkey, changedat ORDER BY changeid DESC) = 1
), events AS (
    SELECT *, CASE WHEN changetype <> 'D' THEN CAST(
        json_array(geographykey, maritalstatus, emailaddress, CAST(yearlyincome AS VARCHAR))
        AS VARCHAR) END AS state
    FROM feed
), turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customerkey ORDER BY changedat NULLS FIRST)
)
SELECT customerkey, CAST(count(state) OVER timeline AS INTEGER) AS version_no, geographykey,
       maritalstatus, emailaddress, yearlyincome, changedat AS valid_from,
       lead(changedat) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW timeline AS (PARTITION BY customerkey ORDER BY changedat NULLS FIRST)
QUALIFY state IS NOT NULL
"""

COLUMN_PROFILE = """
WITH counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stg_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       CAST(if(is_text, coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL) AS BIGINT)
           AS blank_count,
       CAST(if(is_text, max(length(cell)), NULL) AS INTEGER) AS max_length
FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE stg_customer))
LEFT JOIN counts USING (column_name)
GROUP BY column_name, is_text
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT customerkey, month_key, year(order_date) AS y, y * 12 + month(order_date) AS m,
           {money_sum("coalesce(salesamount, 0)")} AS total_sales
    FROM {DATED_SALES} WHERE customerkey IS NOT NULL GROUP BY ALL
)
SELECT a.customerkey, a.month_key, a.total_sales,
       {money_sum("if(b.m = a.m - 1, b.total_sales, 0)")} AS previous_month_sales,
       {money_sum("if(b.m = a.m - 12, b.total_sales, 0)")} AS previous_year_sales,
       {money_sum("if(b.y = a.y AND b.m <= a.m, b.total_sales, 0)")} AS year_to_date_sales
FROM months a JOIN months b USING (customerkey)
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH firsts AS (
    SELECT customerkey, min(order_date) AS first_date, strftime(first_date, '%Y%m') AS cohort_month
    FROM {DATED_SALES} WHERE customerkey IS NOT NULL GROUP BY customerkey
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts
)
SELECT cohort_month, CAST(date_diff('month', first_date, order_date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customerkey) AS active_customers,
       active_customers / cohort_size AS retention, {money_sum("salesamount")} AS total_sales
FROM {DATED_SALES} JOIN members USING (customerkey)
GROUP BY cohort_month, months_since, cohort_size
"""

RFM_SCORES = f"""
WITH buyers AS (
    SELECT customerkey, CAST(DATE '2021-01-01' - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT salesordernumber) AS order_count,
           {money_sum("coalesce(salesamount, 0)")} AS total_sales, count(*) OVER () AS n
    FROM {DATED_SALES} WHERE customerkey IS NOT NULL AND order_date < DATE '2021-01-01'
    GROUP BY customerkey
)
SELECT * EXCLUDE (n),
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // n AS INT) AS monetary_score
FROM buyers
"""

CONTACT_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT customerkey, 'e' || {ascii_lower("trim(emailaddress, ' ')")} AS contact
    FROM stg_customer WHERE trim(emailaddress, ' ') <> ''
    UNION
    SELECT customerkey, 'p' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM stg_customer WHERE regexp_matches(phone, '[1-9]')
), reach AS (
    SELECT customerkey, customerkey AS other FROM stg_customer
    UNION
    SELECT reach.customerkey, b.customerkey
    FROM reach JOIN contacts a ON a.customerkey = other JOIN contacts b USING (contact)
)
SELECT customerkey, min(other) AS master_key, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
