"""DuckDB reference SQL that computes the dimension queries' expected results from raw tables."""

from lakeferry.functions.sql import FULL_NAME, SALARY_BUCKET, TITLE

CUSTOMER_COLUMNS = f"""
    customerkey, geographykey, customeralternatekey, {TITLE} AS title, firstname, middlename,
    lastname, {FULL_NAME} AS fullname, birthdate, maritalstatus, gender, emailaddress,
    yearlyincome, {SALARY_BUCKET} AS salarybucket, totalchildren, numberchildrenathome,
    englisheducation, englishoccupation, houseownerflag, numbercarsowned, addressline1,
    addressline2, phone, datefirstpurchase, commutedistance"""

CUSTOMER_DIMENSION = f"SELECT {CUSTOMER_COLUMNS} FROM stg_customer"

EMPLOYEE_DIMENSION = f"""
SELECT employeekey, parentemployeekey, employeenationalidalternatekey, salesterritorykey,
       firstname, lastname, middlename, {FULL_NAME} AS fullname, title, hiredate, birthdate,
       loginid, emailaddress, phone, maritalstatus, emergencycontactname, emergencycontactphone,
       salariedflag, gender, payfrequency, baserate, vacationhours, sickleavehours, currentflag,
       salespersonflag, departmentname, startdate, enddate, status
FROM stg_employee
"""

ACCOUNT_DIMENSION = "SELECT * EXCLUDE (rollupsign) FROM stg_account"

PRODUCT_DIMENSION = """
SELECT * REPLACE (
    coalesce(standardcost, 0) AS standardcost, coalesce(dealerprice, 0) AS dealerprice,
    CAST(startdate AS DATE) AS startdate, CAST(enddate AS DATE) AS enddate)
FROM stg_product
"""

DIMENSION_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {load_order} AS load_order, count(*) AS row_count,
           {column_count} AS column_count, count(DISTINCT {name}key) AS distinct_keys,
           min({name}key) AS min_key, max({name}key) AS max_key
    FROM stg_{name}"""
    for load_order, name, column_count in (
        (1, "customer", 25),
        (2, "employee", 29),
        (3, "account", 7),
        (4, "product", 15),
    )
)

OVERLONG_VALUES = """
WITH cells AS (
    SELECT 'customer' AS dimension, customerkey AS row_key, column_name, cell,
           CASE WHEN column_name IN ('maritalstatus', 'gender') THEN 10
                WHEN column_name IN ('customeralternatekey', 'englisheducation', 'phone',
                    'englishoccupation', 'houseownerflag', 'commutedistance') THEN 50
                ELSE 500 END AS max_length
    FROM stg_customer UNPIVOT (cell FOR column_name IN (
        customeralternatekey, firstname, middlename, lastname, maritalstatus, gender,
        emailaddress, englisheducation, englishoccupation, houseownerflag, addressline1,
        addressline2, phone, commutedistance))
    UNION ALL
    SELECT 'employee', employeekey, column_name, cell,
           CASE WHEN column_name LIKE '%flag' THEN 5
                WHEN column_name IN ('maritalstatus', 'emergencycontactname',
                    'emergencycontactphone', 'gender', 'status') THEN 50
                WHEN column_name = 'emailaddress' THEN 200
                ELSE 100 END
    FROM stg_employee UNPIVOT (cell FOR column_name IN (
        employeenationalidalternatekey, firstname, lastname, middlename, title, loginid,
        emailaddress, phone, maritalstatus, emergencycontactname, emergencycontactphone,
        salariedflag, gender, currentflag, salespersonflag, departmentname, status))
    UNION ALL
    SELECT 'product', productkey, column_name, cell,
           CASE column_name WHEN 'class' THEN 10 WHEN 'englishproductname' THEN 200 ELSE 100 END
    FROM stg_product UNPIVOT (cell FOR column_name IN (
        productalternatekey, englishproductname, finishedgoodsflag, class, englishdescription,
        status))
)
SELECT DISTINCT dimension, row_key, column_name, CAST(length(cell) AS INTEGER) AS value_length,
       max_length
FROM cells WHERE length(cell) > max_length
"""

CONFORMING_PRODUCTS = """
SELECT * REPLACE (
    CAST(trunc(coalesce(standardcost, 0)) AS INTEGER) AS standardcost,
    CAST(round(coalesce(dealerprice, 0)) AS DECIMAL(18, 0)) AS dealerprice,
    CAST(CAST(startdate AS DATE) AS TIMESTAMP) AS startdate,
    CAST(CAST(enddate AS DATE) AS TIMESTAMP) AS enddate)
FROM stg_product
WHERE trunc(coalesce(standardcost, 0)) BETWEEN -2147483648 AND 2147483647
  AND coalesce(length(englishproductname), 0) <= 200
  AND coalesce(length(class), 0) <= 10
  AND greatest(0, length(productalternatekey), length(finishedgoodsflag),
               length(englishdescription), length(status)) <= 100
"""
