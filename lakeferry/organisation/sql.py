"""Reference DuckDB SQL over the raw tables, defining expected staff and account query results."""

from lakeferry.functions.sql import money_sum

MONTHLY_HEADCOUNT = f"""
SELECT strftime(month_end, '%Y%m') AS month_key, departmentname, count(*) AS headcount,
       {money_sum("baserate")} AS total_base_rate
FROM (
    SELECT * FROM stg_employee JOIN (
        SELECT last_day(DATE '2019-01-01' + to_months(CAST(range AS INTEGER))) AS month_end
        FROM range(24)
    ) ON startdate <= month_end AND (enddate IS NULL OR enddate > month_end)
    QUALIFY employeenationalidalternatekey IS NULL OR 1 = row_number() OVER (
        PARTITION BY month_end, employeenationalidalternatekey
        ORDER BY startdate DESC, employeekey DESC)
)
GROUP BY ALL
"""

ANCESTORS_CTE = """
WITH RECURSIVE walks AS (
    SELECT employeekey, employeekey AS reached, parentemployeekey AS ahead, [employeekey] AS keys
    FROM stg_employee
    UNION ALL
    SELECT w.employeekey, e.employeekey, e.parentemployeekey, list_prepend(e.employeekey, keys)
    FROM walks w JOIN stg_employee e ON e.employeekey = ahead
    WHERE NOT list_contains(keys, ahead)
)"""

REPORTING_LINES = f"""
{ANCESTORS_CTE}
SELECT employeekey, reached AS top_key, CAST(len(keys) - 1 AS INTEGER) AS depth, keys AS key_path,
       CASE WHEN reached IS NULL THEN 'loop' WHEN ahead IS NULL THEN 'rooted'
            ELSE 'orphaned' END AS line_status
FROM stg_employee LEFT JOIN (
    SELECT * FROM walks ANTI JOIN stg_employee e ON e.employeekey = ahead
) USING (employeekey)
"""

ORG_ROLLUP = f"""
{ANCESTORS_CTE}
SELECT reached AS employeekey, count(*) FILTER (len(keys) = 2) AS direct_reports,
       count(*) - 1 AS all_reports, CAST(max(len(keys)) - 1 AS INTEGER) AS levels_below,
       {money_sum("coalesce(baserate, 0)")} AS org_base_rate,
       CAST(sum(coalesce(vacationhours, 0)) AS BIGINT) AS org_vacation_hours
FROM walks JOIN stg_employee USING (employeekey)
GROUP BY reached
"""

ACCOUNT_BRIDGE = """
WITH RECURSIVE walks AS (
    SELECT accountkey AS ancestor_key, accountkey AS descendant_key, 0 AS distance, 1 AS weight,
           [accountkey] AS met
    FROM stg_account
    UNION ALL
    SELECT parent.accountkey, descendant_key, distance + 1,
           weight * CASE child.rollupsign WHEN '-' THEN -1 WHEN '~' THEN 0 ELSE 1 END,
           list_append(met, parent.accountkey)
    FROM walks
    JOIN stg_account child ON child.accountkey = ancestor_key
    JOIN stg_account parent ON parent.accountkey = child.parentaccountkey
    WHERE NOT list_contains(met, parent.accountkey)
)
SELECT * EXCLUDE (met) FROM walks
"""
