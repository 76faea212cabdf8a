"""Explicit schemas for the raw tables, so jobs do not need schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that types every column as string."""
    return ", ".join(f"`{name}` string" for name in columns)


# String fields of a case feed record.
CASE_FIELDS = (
    "agebracket",
    "contractedfromwhichpatientsuspected",
    "currentstatus",
    "dateannounced",
    "detectedcity",
    "detecteddistrict",
    "detectedstate",
    "entryid",
    "gender",
    "nationality",
    "notes",
    "numcases",
    "patientnumber",
    "source1",
    "source2",
    "source3",
    "statecode",
    "statepatientnumber",
    "statuschangedate",
    "typeoftransmission",
)

# Columns of a taxi trip file, all typed as string.
TRIP_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

SALES = f"""
    salesordernumber string, salesorderlinenumber int, customerkey bigint, productkey bigint,
    salesterritorykey bigint, orderdatekey int, orderquantity int, unitprice {MONEY},
    salesamount {MONEY}, filemonth string, loadedat timestamp_ntz
"""

CUSTOMER = f"""
    customerkey bigint, geographykey bigint, customeralternatekey string, firstname string,
    middlename string, lastname string, birthdate date, maritalstatus string, gender string,
    emailaddress string, yearlyincome {MONEY}, totalchildren int, numberchildrenathome int,
    englisheducation string, englishoccupation string, houseownerflag string, numbercarsowned int,
    addressline1 string, addressline2 string, phone string, datefirstpurchase date,
    commutedistance string
"""

CUSTOMER_CHANGE = (
    f"changeid bigint, changedat timestamp_ntz, changetype string, {CUSTOMER}"
)

EMPLOYEE = f"""
    employeekey bigint, parentemployeekey bigint, employeenationalidalternatekey string,
    salesterritorykey bigint, firstname string, lastname string, middlename string, title string,
    hiredate date, birthdate date, loginid string, emailaddress string, phone string,
    maritalstatus string, emergencycontactname string, emergencycontactphone string,
    salariedflag string, gender string, payfrequency int, baserate {MONEY}, vacationhours int,
    sickleavehours int, currentflag string, salespersonflag string, departmentname string,
    startdate date, enddate date, status string
"""

ACCOUNT = """
    accountkey bigint, parentaccountkey bigint, accountcodealternatekey bigint,
    parentaccountcodealternatekey bigint, accountdescription string, accounttype string,
    rollupsign string, valuetype string
"""

PRODUCT = f"""
    productkey bigint, productalternatekey string, productsubcategorykey bigint,
    englishproductname string, standardcost {MONEY}, finishedgoodsflag string,
    safetystocklevel int, reorderpoint int, daystomanufacture int, dealerprice {MONEY},
    class string, englishdescription string, startdate timestamp_ntz, enddate timestamp_ntz,
    status string
"""

API_RESPONSE = """
    response_id bigint, url string, fetched_at timestamp_ntz, status_code int, body string
"""

CASE_DUMP = "file_name string, dumped_at timestamp_ntz, body string"

TRIP = text_schema(TRIP_COLUMNS)

TRIP_FILE = "file_name string, received_at timestamp_ntz, body string"

RAW_TABLES = {
    "fact_internet_sales": SALES,
    "stg_customer": CUSTOMER,
    "stg_customer_updates": CUSTOMER_CHANGE,
    "stg_employee": EMPLOYEE,
    "stg_account": ACCOUNT,
    "stg_product": PRODUCT,
    "case_api_responses": API_RESPONSE,
    "case_dump_files": CASE_DUMP,
    "taxi_trips": TRIP,
    "trip_csv_files": TRIP_FILE,
}
