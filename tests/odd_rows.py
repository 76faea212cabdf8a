"""Edge-case rows for every rule. All people, cases and malformed files here are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.sources.tables import table_path
from tests.building import customer, dump, make_case_payload, make_response, make_sale

NUMBERS = (
    *(
        "7",
        " 7 ",
        "+7",
        "007",
        "1.0",
        "28.5",
        ".5",
        "-.5",
        "5.",
        "0",
        "119.9",
        "120",
        "1.00005",
    ),
    *("2147483647.9", "2147483648", "-2147483648", "999999999999999.99995"),
    *(
        "",
        " ",
        ".",
        "-",
        "1e2",
        "1,5",
        "28-35",
        "NaN",
        "Infinity",
        "7d",
        "7\n",
        "\t7",
        "٧",
        None,
    ),
)
DATES = (
    *("05/06/2020", "02/29/2020", "02/29/2021", "13/05/2020", "25/5/2020", "5/6/2020"),
    *(" 05/06/2020", "05/06/2020\n", "00/10/2020", "05/06/20", "2020-05-06", "", None),
)
TIMES = (
    *(
        "2020-03-08 01:59:59",
        "2020-03-08 02:30:00",
        "2020-11-01 01:30:00",
        "2020-02-30 10:00:00",
    ),
    *(
        "2020-05-01 24:00:00",
        "2020-05-01 10:00:60",
        "2020-05-01T10:00:00",
        "2020-5-1 10:00:00",
    ),
    *("2020-05-01 10:00:00 ", "2020-05-01 10:00:00Z", "1969-12-31 23:45:00", "", None),
)
TEXTS = (
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "#hash",
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "\n",
        "tab\t",
        "null",
        "\\N",
        "naïve 🚕",
        None,
    ),
)
DATE_KEYS = (
    *(20200229, 20190229, 20200700, 20200732),
    *(202007, 2020071, 2020071234, -20200701, 0, None),
)


def _make_sales() -> list[dict]:
    half = Decimal("0.5")
    dimension_keys = {"customerkey": 9001, "productkey": 9001}
    return [
        *(make_sale(f"key{key}", key, customerkey=9001) for key in DATE_KEYS),
        *(
            make_sale(f"buyer{key}", 20200710, half, customerkey=key)
            for key in range(9001, 9009)
        ),
        make_sale("refund", 20200711, Decimal("-3"), customerkey=9003),
        make_sale("no amount", 20200712, None, customerkey=9009),
        make_sale(
            "nobody", 20200712, customerkey=None, productkey=None, orderquantity=None
        ),
        *(
            make_sale(f"file{month}", 20200713, filemonth=month)
            for month in ("", "202013", "a/b", "é")
        ),
        *[make_sale("copied", 20200714, salesterritorykey=900, **dimension_keys)] * 3,
        make_sale(
            "corrected", 20200601, 5, loadedat=datetime(2020, 6, 1), **dimension_keys
        ),
        make_sale("corrected", 20200601, None, loadedat=datetime(2020, 9, 1)),
        *(
            make_sale(f"day{day}", 20200300 + day, productkey=9002)
            for day in (1, 8, 9, 10, 20)
        ),
    ]


def _make_customers() -> list[dict]:
    shared_fields = {"lastname": "Twin", "maritalstatus": "S"}
    return [
        *[customer(9001, yearlyincome=Decimal("7999.5"), emailaddress=" A@x.example ")]
        * 3,
        customer(
            9002,
            yearlyincome=Decimal("7999.4999"),
            emailaddress="a@X.example",
            phone="1-2",
        ),
        customer(9003, yearlyincome=None, middlename="", phone="(12)"),
        customer(9004, gender="M", phone="000", **shared_fields),
        customer(9005, gender="M", phone="0-0-0", **shared_fields),
        customer(9006, gender="m", **shared_fields),
        customer(
            9007, middlename=None, emailaddress="É@x.example", yearlyincome=300_001
        ),
        customer(
            9008, gender="F ", emailaddress="é@x.example", maritalstatus="🚕" * 11
        ),
        customer(9009, emailaddress=" ", yearlyincome=200_000, geographykey=9009),
    ]


def _make_customer_updates() -> list[dict]:
    events = [
        (9001, "U", 1, 5),
        (9001, "U", 1, 6),
        (9001, "U", 2, 6),
        (9001, "D", 3, None),
        (9001, "D", 4, None),
        (9001, "d", 5, 6),
        (9009, "D", 1, None),
        (9100, "D", 1, None),
        (9101, "I", 2, None),
        (9101, "U", 1, 7),
    ]
    changes = [
        customer(
            key, changeid=9000 + index, changetype=change_type, yearlyincome=income
        )
        | {"changedat": datetime(2021, month, 14, 2, 30)}
        for index, (key, change_type, month, income) in enumerate(events)
    ]
    return changes + changes[:2]


def _make_employees() -> list[dict]:
    parents = {
        9001: 9001,
        9002: 9001,
        9003: 9004,
        9004: 9005,
        9005: 9003,
        9006: 9004,
        9007: 8999,
    }
    salesperson_fields = {"salesterritorykey": 900, "salespersonflag": "TRUE"}
    employment_periods = [
        (date(2020, 7, 31), None),
        (date(2020, 6, 1), date(2020, 7, 1)),
        (date(2020, 7, 5), date(2020, 7, 5)),
        (date(2019, 1, 31), date(9999, 12, 31)),
        (None, None),
    ]
    return [
        *(
            {"employeekey": key, "parentemployeekey": parent}
            for key, parent in parents.items()
        ),
        *(
            {
                "employeekey": 9100 + period_index * 10 + id_index,
                "startdate": start,
                "enddate": end,
            }
            | {"employeenationalidalternatekey": national_id}
            | salesperson_fields
            for period_index, (start, end) in enumerate(employment_periods)
            for id_index, national_id in enumerate(
                (f"own{period_index}", "shared", None)
            )
        ),
    ]


def _make_accounts() -> list[dict]:
    cyclic_edges = [(9001, 9001, "-"), (9002, 9003, "-"), (9003, 9002, "~")]
    edges = [*cyclic_edges, (9004, 9002, " -"), (9005, 1, None)]
    return [
        dict(zip(("accountkey", "parentaccountkey", "rollupsign"), edge))
        for edge in edges
    ]


def _make_products() -> list[dict]:
    def make_timestamp(day: int | None) -> datetime | None:
        return day and datetime(2020, 3, day, 2, 30)

    periods = [(1, 8), (8, 10), (8, 9), (12, None), (15, 16), (5, 5), (None, 3)]
    costs = ["2147483647.9", "2147483648", None, "-2147483648.9", "-0.9", "1", "2"]
    return [
        {
            "productkey": 9001 + index,
            "productalternatekey": "odd",
            "class": "🚕" * (7 + index),
        }
        | {
            "startdate": make_timestamp(start),
            "enddate": make_timestamp(end),
            "standardcost": cost and Decimal(cost),
        }
        | {"dealerprice": Decimal("-2.5") + index}
        for index, ((start, end), cost) in enumerate(zip(periods, costs))
    ]


def _make_case_payloads() -> list[str]:
    def make_patient(patient_number: str, sources: str) -> dict:
        return {
            "patientnumber": patient_number,
            "contractedfromwhichpatientsuspected": sources,
        }

    statuses = ("A", " a", "", "B", "a")
    valid_json = make_case_payload({"entryid": "never read"})
    return [
        make_case_payload(
            *(
                {"entryid": f"n{index}", "agebracket": text, "numcases": text}
                | {"statecode": "ODD", "dateannounced": "05/01/2020"}
                for index, text in enumerate(NUMBERS)
            )
        ),
        make_case_payload(
            *(
                {"dateannounced": text, "statecode": code}
                for text in DATES
                for code in ("", None)
            )
        ),
        make_case_payload(
            *(
                dict.fromkeys(["entryid", "notes", "agebracket", "gender"], text)
                for text in TEXTS
            )
        ),
        make_case_payload(
            {"entryid": 5, "notes": True, "numcases": 2.5, "Extra": {"a": [1]}},
            None,
            7,
            {},
        ),
        make_case_payload(
            *({"entryid": "flips", "currentstatus": status} for status in statuses)
        ),
        make_case_payload(
            make_patient("91", "P92"),
            make_patient("92", "p91, P92"),
            make_patient("93", "P92 P094"),
        ),
        make_case_payload(
            make_patient("94", ""),
            make_patient("910", "P999999"),
            make_patient("95", "P94,P910,P93"),
        ),
        *(
            valid_json[:-3],
            valid_json + "}",
            valid_json + valid_json,
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
        ),
        *(
            "",
            "null",
            "7",
            "{}",
            '{"raw_data": null}',
            '{"raw_data": {"entryid": "1"}}',
        ),
        make_case_payload(),
    ]


def _make_dumps() -> list[dict]:
    file_names = (
        "_hidden.json",
        ".dot.json",
        "../up.json",
        "a b+c%20*.json",
        "é:[1].json",
    )
    return [
        *(
            dump(f"odd{index}.json", "2020-08-20") | {"body": body}
            for index, body in enumerate(_make_case_payloads())
        ),
        *(
            dump(name, "2020-06-01", {"entryid": "flips", "currentstatus": name})
            for name in file_names
        ),
    ]


def _make_responses() -> list[dict]:
    first = make_case_payload({"entryid": "first"})
    second = make_case_payload({"entryid": "second"})
    failures = [(None, None), (500, first), (429, "")]
    attempts = [*failures, (200, first), (200, first), (399, second), (200, "{")]
    pages = enumerate(_make_case_payloads())
    return [
        *(
            make_response(9000 + index, f"odd/{index}", 200, body)
            for index, body in pages
        ),
        *(
            make_response(9100 + index, "retried", *attempt)
            for index, attempt in enumerate(attempts)
        ),
        make_response(9200, "no body", 200, None),
    ]


def _make_trips() -> list[dict]:
    base_trip = {
        "vendorid": "odd",
        "pickup_datetime": "2020-03-07 23:50:00",
        "dropoff_datetime": "2020-11-01 01:45:00",
        "passenger_count": "1",
        "trip_distance": "1",
        "pulocationid": "900",
        "dolocationid": "900",
        "fare_amount": "10",
    }
    return [
        {},
        *(base_trip | {"passenger_count": text} for text in NUMBERS),
        *(base_trip | {"fare_amount": text} for text in NUMBERS),
        *(base_trip | {"pickup_datetime": text} for text in TIMES),
        *(
            base_trip | {"vendorid": text, "payment_type": text, "dolocationid": "901"}
            for text in TEXTS
        ),
    ]


def _make_trip_files() -> list[dict]:
    bodies = {
        "_late header.csv": '\r\n\n"Fare_Amount",VENDORID,vendorid,other\r\n1,2,3,4\n"",," ",',
        "quotes+100%.csv": 'vendorid,tip_amount\n"a,""b""", c \n"open,1\n1,"2"3\n1\n1,2,3\n \n',
        "header twice.gz": "vendorid\nvendorid\n7\n7",
        "header only.csv": "vendorid,fare_amount\n",
        "empty.csv": "",
    }
    metadata = {"received_at": datetime(2020, 5, 1)}
    return [
        metadata | {"file_name": name, "body": body} for name, body in bodies.items()
    ]


EDGE_CASE_BUILDERS = {
    "fact_internet_sales": _make_sales,
    "stg_customer": _make_customers,
    "stg_customer_updates": _make_customer_updates,
    "stg_employee": _make_employees,
    "stg_account": _make_accounts,
    "stg_product": _make_products,
    "case_api_responses": _make_responses,
    "case_dump_files": _make_dumps,
    "taxi_trips": _make_trips,
    "trip_csv_files": _make_trip_files,
}


def write_tables_with_edge_cases(source_dir: str, target_dir: str) -> None:
    """Copy every raw table and append its edge-case rows."""
    for name, build_rows in EDGE_CASE_BUILDERS.items():
        sample = pq.read_table(table_path(source_dir, name))
        edge_cases = pa.Table.from_pylist(build_rows(), sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(target_dir, name)
        )
