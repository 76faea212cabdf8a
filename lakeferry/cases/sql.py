"""Reference DuckDB SQL that computes the case queries' expected results from the raw tables."""

from lakeferry.functions.sql import GENDER_LABEL, lenient_int, number, parse_slash_date
from lakeferry.schemas import CASE_FIELDS

FIELDS = ", ".join(CASE_FIELDS)

_DOCUMENT = "CAST(CASE WHEN json_valid(body) THEN body END AS JSON)"
_ELEMENTS = f"json_extract({_DOCUMENT}, '$.raw_data[*]')"
_TEXT_FIELDS = ", ".join(f"element ->> '{name}' AS {name}" for name in CASE_FIELDS)


def _build_records_sql(documents_sql: str) -> str:
    return f"""(
    SELECT *, {_TEXT_FIELDS} FROM (
        SELECT * EXCLUDE (elements), unnest(elements) AS element,
               CAST(generate_subscripts(elements, 1) AS INTEGER) AS record_no
        FROM (SELECT * EXCLUDE (body), {_ELEMENTS} AS elements FROM {documents_sql})
    ))"""


def _latest(records_sql: str, order_by: str) -> str:
    return f"""(
    SELECT * FROM {records_sql} WHERE entryid <> ''
    QUALIFY row_number() OVER (PARTITION BY entryid ORDER BY {order_by}, record_no DESC) = 1)"""


DUMP_RECORDS = _build_records_sql("case_dump_files")
API_RECORDS = _build_records_sql(
    "(SELECT * FROM case_api_responses WHERE status_code < 400)"
)
DUMP_ENTRIES = _latest(DUMP_RECORDS, "dumped_at DESC, file_name DESC")
API_ENTRIES = _latest(API_RECORDS, "fetched_at DESC, response_id DESC")

TIMEKEY = f"strftime({parse_slash_date('dateannounced')}, '%Y%m%d')"

CURATED_COLUMNS = f"""
    coalesce({lenient_int("agebracket")}, -1) AS agebracket,
    contractedfromwhichpatientsuspected AS patientsuspected, currentstatus, {TIMEKEY} AS timekey,
    detectedcity, coalesce(detecteddistrict, 'unassigned') AS detecteddistrict, detectedstate,
    coalesce(gender, 'M') AS gender, nationality, notes, {lenient_int("numcases")} AS numcases,
    patientnumber, source1, source2, source3, statecode, statepatientnumber, statuschangedate,
    typeoftransmission"""

FETCHED_PAGES = """
WITH requests AS (
    SELECT *, coalesce(status_code < 400, false) AS succeeded,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS n
    FROM case_api_responses QUALIFY n <= 3
)
SELECT url, CAST(n AS INTEGER) AS attempts, succeeded, status_code,
       if(succeeded, body, NULL) AS body
FROM requests
WINDOW page AS (PARTITION BY url)
QUALIFY n = coalesce(min(n) FILTER (succeeded) OVER page, max(n) OVER page)
"""

API_HEALTH = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_day, outcome, count(*) AS answers,
       count(DISTINCT url) AS urls,
       CAST(sum(if(outcome = 'good', len({_ELEMENTS}), 0)) AS BIGINT) AS record_count
FROM (
    SELECT *, CASE WHEN status_code IS NULL THEN 'timeout'
                   WHEN status_code >= 400 THEN 'error_status'
                   WHEN json_type({_DOCUMENT}, '$.raw_data') = 'ARRAY' THEN 'good'
                   ELSE 'no_records' END AS outcome
    FROM case_api_responses
)
GROUP BY ALL
"""

LANDED_RECORDS = f"SELECT {FIELDS} FROM {API_RECORDS}"

CURATED_DUMPS = f"SELECT {CURATED_COLUMNS} FROM {DUMP_RECORDS}"

_LATEST_VALID_PAGES = f"""(
    SELECT * FROM case_api_responses
    WHERE status_code < 400 AND json_type({_DOCUMENT}, '$.raw_data') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

CURATED_LATEST_PAGES = (
    f"SELECT {CURATED_COLUMNS} FROM {_build_records_sql(_LATEST_VALID_PAGES)}"
)

CURRENT_ENTRIES = f"SELECT {FIELDS}, file_name, dumped_at FROM {DUMP_ENTRIES}"

REFRESHED_DAYS = f"""
SELECT {TIMEKEY} AS timekey, count(*) AS row_count,
       count(*) FILTER (dumped_at >= '2020-08-15') AS added_rows, added_rows > 0 AS touched
FROM {DUMP_RECORDS} GROUP BY timekey
"""

FIELD_CENSUS = f"""
SELECT key AS field_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS record_count, count(DISTINCT file_name) AS file_count,
       min(dumped_at) AS first_dumped_at
FROM (
    SELECT file_name, dumped_at, unnest(json_keys(element)) AS key,
           unnest(json_type(element, '$.*')) AS type
    FROM {DUMP_RECORDS}
)
GROUP BY ALL
"""

DEFAULT_AUDIT = f"""
SELECT statecode, count(*) AS record_count, count(*) - count(gender) AS gender_defaulted,
       count(*) - count(detecteddistrict) AS district_defaulted,
       count(*) - count({lenient_int("agebracket")}) AS age_defaulted,
       count(*) - count({lenient_int("numcases")}) AS count_lost,
       count(*) - count({parse_slash_date("dateannounced")}) AS date_lost
FROM {DUMP_RECORDS} GROUP BY statecode
"""

REPAIRED_DATES = rf"""
WITH readings AS (
    SELECT statecode, dateannounced,
           nullif(regexp_extract(dateannounced, '^ *(\d\d?/\d\d?/\d\d\d\d) *$', 1), '') AS bare,
           CAST(try_strptime(bare, '%m/%d/%Y') AS DATE) AS by_month,
           CAST(try_strptime(bare, '%d/%m/%Y') AS DATE) AS by_day
    FROM {DUMP_RECORDS}
), ordered AS (
    SELECT *, count(by_day) OVER state > count(by_month) OVER state AS day_first
    FROM readings WINDOW state AS (PARTITION BY statecode)
)
SELECT statecode, dateannounced, count(*) AS record_count, day_first,
       if(day_first, coalesce(by_day, by_month), coalesce(by_month, by_day)) AS announced_on
FROM ordered GROUP BY ALL
"""

FEED_DIFFERENCES = f"""
SELECT coalesce(a.entryid, d.entryid) AS entryid,
       CASE WHEN d.entryid IS NULL THEN 'api_only' WHEN a.entryid IS NULL THEN 'dump_only'
            ELSE 'status_differs' END AS finding,
       a.currentstatus AS api_status, d.currentstatus AS dump_status
FROM {API_ENTRIES} a FULL JOIN {DUMP_ENTRIES} d ON a.entryid = d.entryid
WHERE a.entryid IS NULL OR d.entryid IS NULL OR a.currentstatus IS DISTINCT FROM d.currentstatus
"""

DAILY_SERIES = f"""
WITH reported AS (
    SELECT statecode, {parse_slash_date("dateannounced")} AS day,
           sum(coalesce({lenient_int("numcases")}, 0)) AS cases
    FROM {DUMP_ENTRIES} WHERE statecode <> '' AND day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT statecode,
           CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS announced_on
    FROM reported GROUP BY statecode
)
SELECT statecode, announced_on,
       CAST(sum(if(day = announced_on, cases, 0)) AS BIGINT) AS new_cases,
       CAST(sum(cases) AS BIGINT) AS cumulative_cases,
       sum(if(day > announced_on - 7, cases, 0)) / 7 AS week_mean
FROM calendar JOIN reported USING (statecode)
WHERE day <= announced_on GROUP BY ALL
"""

OUTCOMES_BY_AGE = f"""
SELECT CAST(if(age < 120 AND NOT regexp_matches(agebracket, '[+-]'), floor(age / 10) * 10, -1)
            AS INTEGER) AS age_band,
       label AS gender, count(*) AS entry_count,
       count(*) FILTER (status = 'recovered') AS recovered,
       count(*) FILTER (status = 'deceased') AS deceased,
       avg(elapsed) FILTER (status IN ('recovered', 'deceased') AND elapsed >= 0) AS mean_days
FROM (
    SELECT agebracket, {number("agebracket")} AS age, {GENDER_LABEL} AS label,
           lower(trim(currentstatus, ' ')) AS status,
           ({parse_slash_date("statuschangedate")}) - ({parse_slash_date("dateannounced")}) AS elapsed
    FROM {DUMP_ENTRIES}
)
GROUP BY ALL
"""

TRANSMISSION_GENERATIONS = rf"""
WITH RECURSIVE records AS (
    SELECT * FROM {DUMP_RECORDS} WHERE patientnumber <> ''
), patients AS (
    SELECT DISTINCT patientnumber FROM records
), links AS (
    SELECT DISTINCT * FROM (
        SELECT patientnumber,
               unnest(regexp_extract_all(contractedfromwhichpatientsuspected, '[Pp](\d+)', 1))
                   AS source
        FROM records
    ) WHERE source <> patientnumber AND source IN (SELECT patientnumber FROM patients)
), chains AS (
    SELECT patientnumber, [patientnumber] AS chain
    FROM patients ANTI JOIN links USING (patientnumber)
    UNION ALL
    SELECT links.patientnumber, list_append(chain, links.patientnumber)
    FROM chains JOIN links ON source = chains.patientnumber
    WHERE NOT list_contains(chain, links.patientnumber)
)
SELECT patientnumber, chain[1] AS origin, CAST(len(chain) - 1 AS INTEGER) AS generation,
       (SELECT count(*) FROM links WHERE source = patients.patientnumber) AS direct_infections
FROM patients LEFT JOIN chains USING (patientnumber)
QUALIFY row_number() OVER (PARTITION BY patientnumber ORDER BY len(chain), chain[1]) = 1
"""
