"""Target schemas for the warehouse dimensions, with columns in table order."""

CUSTOMER_SCHEMA = """
    customerkey bigint, geographykey bigint, customeralternatekey varchar(50), title varchar(500),
    firstname varchar(500), middlename varchar(500), lastname varchar(500), fullname varchar(500),
    birthdate date, maritalstatus varchar(10), gender varchar(10), emailaddress varchar(500),
    yearlyincome decimal(19,4), salarybucket varchar(50), totalchildren int,
    numberchildrenathome int, englisheducation varchar(50), englishoccupation varchar(50),
    houseownerflag varchar(50), numbercarsowned int, addressline1 varchar(500),
    addressline2 varchar(500), phone varchar(50), datefirstpurchase date,
    commutedistance varchar(50)
"""

EMPLOYEE_SCHEMA = """
    employeekey bigint, parentemployeekey bigint, employeenationalidalternatekey varchar(100),
    salesterritorykey bigint, firstname varchar(100), lastname varchar(100),
    middlename varchar(100), fullname varchar(500), title varchar(100), hiredate date,
    birthdate date, loginid varchar(100), emailaddress varchar(200), phone varchar(100),
    maritalstatus varchar(50), emergencycontactname varchar(50),
    emergencycontactphone varchar(50), salariedflag char(5), gender varchar(50), payfrequency int,
    baserate decimal(19,4), vacationhours int, sickleavehours int, currentflag char(5),
    salespersonflag char(5), departmentname varchar(100), startdate date, enddate date,
    status varchar(50)
"""

ACCOUNT_SCHEMA = """
    accountkey bigint, parentaccountkey bigint, accountcodealternatekey bigint,
    parentaccountcodealternatekey bigint, accountdescription string, accounttype string,
    valuetype string
"""

PRODUCT_SCHEMA = """
    productkey bigint, productalternatekey varchar(100), productsubcategorykey bigint,
    englishproductname varchar(200), standardcost int, finishedgoodsflag varchar(100),
    safetystocklevel int, reorderpoint int, daystomanufacture int, dealerprice decimal(18,0),
    class varchar(10), englishdescription varchar(100), startdate timestamp_ntz,
    enddate timestamp_ntz, status varchar(100)
"""
