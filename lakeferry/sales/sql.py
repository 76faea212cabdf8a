"""DuckDB reference SQL over the raw tables, defining the expected results of the sales queries."""

from lakeferry.functions.sql import (
    DATED_SALES,
    FULL_NAME,
    GENDER_LABEL,
    MARITAL_LABEL,
    MONTH_KEY,
    ORDER_DATE,
    SALARY_BUCKET,
    money_sum,
)

QUALIFYING_PREDICATE = "(gender IN ('M', 'F') AND round(yearlyincome) >= 8000)"
CUSTOMERS = "(SELECT DISTINCT * FROM stg_customer)"
TOTAL_SALES = f"{money_sum('salesamount')} AS total_sales"

LAKE_TOTALS_OF_ALL_FILES = rf"""
SELECT filemonth, month_key, firstname AS first_name, lastname AS last_name, full_name,
       emailaddress AS email_address, {GENDER_LABEL} AS gender,
       {MARITAL_LABEL} AS marital_status, total_sales
FROM (
    SELECT filemonth, {MONTH_KEY} AS month_key, firstname, lastname, {FULL_NAME} AS full_name,
           emailaddress, gender, maritalstatus, {TOTAL_SALES}
    FROM fact_internet_sales JOIN stg_customer USING (customerkey)
    WHERE {QUALIFYING_PREDICATE} AND regexp_full_match(filemonth, '[1-9]\d\d\d(0[1-9]|1[0-2])')
    GROUP BY ALL
)
"""

LAKE_TOTALS_OF_MONTH = f"""
SELECT * EXCLUDE (filemonth) FROM ({LAKE_TOTALS_OF_ALL_FILES}) WHERE filemonth = '202007'
"""

WAREHOUSE_TOTALS_OF_MONTH = f"""
SELECT monthkey, firstname, lastname, fullname, emailaddress, {GENDER_LABEL} AS gender,
       {MARITAL_LABEL} AS maritalstatus, CAST(round(total_sales) AS DECIMAL(18, 0)) AS totalsales
FROM (
    SELECT {MONTH_KEY} AS monthkey, firstname, lastname, {FULL_NAME} AS fullname, emailaddress,
           gender, maritalstatus, {TOTAL_SALES}
    FROM fact_internet_sales JOIN stg_customer USING (customerkey)
    WHERE {MONTH_KEY} = '202007'
    GROUP BY ALL
)
"""

MONTH_END_TABLE_SIZES = f"""
SELECT 'sales' AS step_name, count(*) AS row_count,
       CAST(sum(totalsales) AS DECIMAL(18, 0)) AS total_sales
FROM ({WAREHOUSE_TOTALS_OF_MONTH})
UNION ALL
SELECT 'customers', count(*), NULL FROM stg_customer
"""

EXPORTED_MONTHS = f"""
SELECT coalesce(strftime({ORDER_DATE}, '%Y%m'), 'unknown') AS month_key, count(*) AS row_count,
       count(DISTINCT salesordernumber) AS order_count,
       count(*) - count(customerkey) AS no_customer_rows, {TOTAL_SALES}
FROM fact_internet_sales GROUP BY ALL
"""

ORDER_MONTH_TOTALS = f"""
SELECT month_key, customerkey, count(*) AS row_count, {TOTAL_SALES},
       count(*) FILTER (filemonth > month_key) AS late_rows, max(filemonth) AS last_filemonth
FROM {DATED_SALES} GROUP BY ALL
"""

CURRENT_ORDER_LINES = """
SELECT *, min(loadedat) OVER (PARTITION BY salesordernumber, salesorderlinenumber) AS first_loadedat
FROM fact_internet_sales
QUALIFY row_number() OVER (
    PARTITION BY salesordernumber, salesorderlinenumber ORDER BY loadedat DESC) = 1
"""

QUARANTINED_SALES = f"""
SELECT * FROM (
    SELECT f.*, concat_ws(',',
        CASE WHEN c.customerkey IS NULL THEN 'bad_customer' END,
        CASE WHEN p.productkey IS NULL THEN 'bad_product' END,
        CASE WHEN ({ORDER_DATE}) IS NULL THEN 'bad_date' END,
        CASE WHEN strftime({ORDER_DATE}, '%Y%m') <> filemonth THEN 'wrong_file' END,
        CASE WHEN salesamount IS NULL THEN 'no_amount' END) AS faults
    FROM fact_internet_sales f
    LEFT JOIN {CUSTOMERS} c ON c.customerkey = f.customerkey
    LEFT JOIN stg_product p ON p.productkey = f.productkey
) WHERE faults <> ''
"""

RECONCILED_TOTALS = f"""
WITH matched AS (
    SELECT {MONTH_KEY} AS month_key, filemonth, coalesce(salesamount, 0) AS a, coalesce(n, 0) AS n,
           coalesce(qualifies, false) AS qualifies
    FROM fact_internet_sales LEFT JOIN (
        SELECT customerkey, {QUALIFYING_PREDICATE} AS qualifies, count(*) AS n FROM stg_customer GROUP BY ALL
    ) USING (customerkey)
)
SELECT month_key,
       {money_sum("a")} AS fact_sales,
       {money_sum("if(n = 0, a, 0)")} AS unmatched_sales,
       {money_sum("if(n > 1, a * (n - 1), 0)")} AS duplicated_sales,
       {money_sum("a * n")} AS warehouse_sales,
       {money_sum("if(qualifies, 0, a * n)")} AS filtered_sales,
       {money_sum("if(qualifies AND filemonth = month_key, a * n, 0)")} AS lake_sales,
       {money_sum("if(qualifies AND filemonth IS DISTINCT FROM month_key, a * n, 0)")}
           AS other_file_sales
FROM matched GROUP BY month_key
"""

MONTH_COMPLETENESS = f"""
SELECT month_key, days_after_month, count(*) AS row_count, {TOTAL_SALES}, share_arrived
FROM (
    SELECT *, CAST(greatest(CAST(loadedat AS DATE) - last_day(order_date), 0) AS INTEGER)
                  AS days_after_month,
           cume_dist() OVER (PARTITION BY month_key ORDER BY days_after_month) AS share_arrived
    FROM {DATED_SALES}
)
GROUP BY ALL
"""

WIDE_SALES = f"""
SELECT salesordernumber, salesorderlinenumber, customerkey, productkey, orderquantity, salesamount,
       {ORDER_DATE} AS order_date, strftime({ORDER_DATE}, '%Y%m') AS month_key, full_name,
       salary_bucket, productalternatekey, englishproductname, standardcost
FROM fact_internet_sales
LEFT JOIN (
    SELECT customerkey, {FULL_NAME} AS full_name, {SALARY_BUCKET} AS salary_bucket FROM {CUSTOMERS}
) USING (customerkey)
LEFT JOIN (
    SELECT * REPLACE (coalesce(standardcost, 0) AS standardcost) FROM stg_product
) USING (productkey)
"""

FIRST_SALES = """
SELECT CAST(row_number() OVER (ORDER BY loadedat, salesordernumber, salesorderlinenumber)
            AS INTEGER) AS row_no, *
FROM fact_internet_sales QUALIFY row_no <= 10
"""

GRADUATE_SALES = f"""
SELECT englishoccupation, productsubcategorykey, count(*) AS row_count, {TOTAL_SALES}
FROM fact_internet_sales JOIN stg_customer USING (customerkey) JOIN stg_product USING (productkey)
WHERE orderdatekey BETWEEN 20200101 AND 20200630 AND englisheducation = 'Degree'
GROUP BY ALL
"""

DEMOGRAPHIC_CUBE = f"""
SELECT coalesce(y, 'All') AS order_year, coalesce(g, 'All') AS gender,
       coalesce(m, 'All') AS marital_status, coalesce(b, 'All') AS salary_bucket,
       count(*) AS row_count, count(DISTINCT customerkey) AS buyers, {TOTAL_SALES}
FROM (
    SELECT left(month_key, 4) AS y, {GENDER_LABEL} AS g, {MARITAL_LABEL} AS m,
           {SALARY_BUCKET} AS b, customerkey, salesamount
    FROM {DATED_SALES} JOIN {CUSTOMERS} USING (customerkey)
)
GROUP BY CUBE (y, g, m, b) HAVING count(*) > 0
"""

TOP_CUSTOMERS = f"""
SELECT month_key,
       CAST(row_number() OVER (PARTITION BY month_key ORDER BY total_sales DESC, customerkey)
            AS INTEGER) AS sales_rank,
       customerkey, emailaddress AS email_address, total_sales,
       CAST(total_sales AS DOUBLE) / nullif(sum(total_sales) OVER (PARTITION BY month_key), 0)
           AS sales_share
FROM (
    SELECT month_key, customerkey, emailaddress, {TOTAL_SALES}
    FROM {DATED_SALES} JOIN {CUSTOMERS} USING (customerkey)
    WHERE salesamount IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

SALES_PER_SELLER = f"""
SELECT t.salesterritorykey, month_key, total_sales,
       count(DISTINCT employeenationalidalternatekey) AS sellers,
       CAST(total_sales AS DOUBLE) / nullif(sellers, 0) AS sales_per_seller
FROM (
    SELECT salesterritorykey, month_key, CAST(date_trunc('month', order_date) AS DATE) AS first_day,
           {TOTAL_SALES}
    FROM {DATED_SALES} WHERE salesterritorykey IS NOT NULL GROUP BY ALL
) t
LEFT JOIN stg_employee e
    ON e.salesterritorykey = t.salesterritorykey AND lower(salespersonflag) = 'true'
    AND startdate <= last_day(first_day)
    AND (enddate IS NULL OR (enddate > startdate AND enddate > first_day))
GROUP BY t.salesterritorykey, month_key, total_sales
"""
