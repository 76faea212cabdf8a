"""Transform staged extracts into dimensions. Each transform maps rows 1:1 without a shuffle."""

from pyspark.sql import DataFrame

from lakeferry.dimensions import targets
from lakeferry.functions.dates import as_date
from lakeferry.functions.numbers import fill_default
from lakeferry.functions.people import derive_title, full_name, salary_bucket
from lakeferry.schemas import as_schema


def with_customer_labels(customers: DataFrame) -> DataFrame:
    """Add each customer's courtesy title, full name and salary bucket."""
    return customers.withColumns(
        {
            "title": derive_title("maritalstatus", "gender"),
            "fullname": full_name(),
            "salarybucket": salary_bucket("yearlyincome"),
        }
    )


def dim_customer(extract: DataFrame) -> DataFrame:
    """Add the customer labels and select the columns in target schema order."""
    return with_customer_labels(extract).select(
        as_schema(targets.CUSTOMER_SCHEMA).names
    )


def dim_employee(extract: DataFrame) -> DataFrame:
    """Add each employee's full name. ``title`` is the job title and passes through unchanged."""
    employees = extract.withColumn("fullname", full_name())
    return employees.select(as_schema(targets.EMPLOYEE_SCHEMA).names)


def dim_account(extract: DataFrame) -> DataFrame:
    """Select the seven account columns in the target schema."""
    return extract.select(as_schema(targets.ACCOUNT_SCHEMA).names)


def dim_product(extract: DataFrame) -> DataFrame:
    """Fill null costs and prices with zero, and cast the validity timestamps to dates."""
    derived_columns = {
        "standardcost": fill_default("standardcost", 0),
        "dealerprice": fill_default("dealerprice", 0),
        "startdate": as_date("startdate"),
        "enddate": as_date("enddate"),
    }
    return extract.withColumns(derived_columns).select(
        as_schema(targets.PRODUCT_SCHEMA).names
    )
