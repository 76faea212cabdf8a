"""DuckDB reference SQL that computes the expected product query results from the raw tables."""

from lakeferry.functions.sql import DATED_SALES, money_sum

VERSION_FINDINGS = """
WITH versions AS (
    SELECT *, CASE WHEN startdate IS NULL THEN 'no_start'
                   WHEN enddate <= startdate THEN 'empty' END AS defect
    FROM stg_product WHERE productalternatekey IS NOT NULL
), covered AS (
    SELECT v.productkey, productalternatekey, v.startdate,
           CASE WHEN bool_and(e.enddate IS NOT NULL) THEN max(e.enddate) END AS covered_until
    FROM versions v JOIN versions e USING (productalternatekey)
    WHERE v.defect IS NULL AND e.defect IS NULL
      AND (e.startdate, e.productkey) < (v.startdate, v.productkey)
    GROUP BY ALL
)
SELECT productkey, productalternatekey,
       if(covered_until < startdate, 'gap', 'overlap') AS finding, covered_until
FROM covered WHERE covered_until IS DISTINCT FROM startdate
UNION ALL
SELECT productkey, productalternatekey, defect, NULL FROM versions WHERE defect IS NOT NULL
"""

MONTHLY_MARGINS = f"""
SELECT month_key, productalternatekey, count(*) AS row_count,
       count(*) - count(cost) AS uncosted_rows,
       {money_sum("coalesce(salesamount, 0)")} AS total_sales,
       CAST(sum(coalesce(cost, 0)) AS DECIMAL(38, 4)) AS total_cost,
       total_sales - total_cost AS margin
FROM (
    SELECT month_key, sold.productalternatekey, salesamount, orderquantity * (
        SELECT v.standardcost FROM stg_product v
        WHERE v.productalternatekey = sold.productalternatekey
          AND CAST(v.startdate AS DATE) <= order_date
          AND (v.enddate IS NULL OR CAST(v.enddate AS DATE) > order_date)
        ORDER BY v.startdate DESC, v.productkey DESC LIMIT 1
    ) AS cost
    FROM {DATED_SALES} JOIN stg_product sold USING (productkey)
    WHERE sold.productalternatekey IS NOT NULL
)
GROUP BY month_key, productalternatekey
"""

BASKET_PAIRS = """
WITH items AS (
    SELECT DISTINCT salesordernumber, productalternatekey AS product
    FROM fact_internet_sales JOIN stg_product USING (productkey)
    WHERE orderquantity > 0 AND productalternatekey IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM items
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.orders AS a_orders, b.orders AS b_orders,
       count(*) * (SELECT count(DISTINCT salesordernumber) FROM items) / (a.orders * b.orders)
           AS lift
FROM counted a JOIN counted b ON a.salesordernumber = b.salesordernumber AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
"""
