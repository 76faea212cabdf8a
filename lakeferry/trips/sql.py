"""Expected results of the trip queries, as DuckDB SQL over the raw tables."""

from collections.abc import Sequence

from lakeferry.functions.sql import lenient_int, number, parse_timestamp_ntz
from lakeferry.schemas import TRIP_COLUMNS

_HAS_POSITIVE_MEASURES = (
    f"{number('passenger_count')} > 0 AND {number('trip_distance')} > 0"
)
_HAS_LOCATIONS = "pulocationid <> '' AND dolocationid <> ''"

TIMED_CLEAN_TRIPS = f"""(
    SELECT pulocationid AS pickuplocationid, dolocationid AS droplocationid,
           {parse_timestamp_ntz("pickup_datetime")} AS pickup, {parse_timestamp_ntz("dropoff_datetime")} AS dropoff,
           {number("passenger_count")} AS passengers, {number("trip_distance")} AS distance
    FROM taxi_trips WHERE vendorid <> '' AND {_HAS_POSITIVE_MEASURES} AND {_HAS_LOCATIONS} AND pickup IS NOT NULL
)"""

CLEAN_TRIPS = f"""
SELECT * RENAME (pulocationid AS pickuplocationid, dolocationid AS droplocationid)
FROM (SELECT nullif(COLUMNS(*), '') FROM taxi_trips)
WHERE vendorid <> '' AND {_HAS_POSITIVE_MEASURES} AND {_HAS_LOCATIONS}
"""

STAGE_COUNTS = f"""
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped_rows
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM taxi_trips
    UNION ALL
    SELECT 2, 'with_vendor', count(*) FROM taxi_trips WHERE vendorid <> ''
    UNION ALL
    SELECT 3, 'positive', count(*) FROM taxi_trips WHERE vendorid <> '' AND {_HAS_POSITIVE_MEASURES}
    UNION ALL
    SELECT 4, 'with_locations', count(*) FROM ({CLEAN_TRIPS})
)
"""


def build_statistics_sql(from_clause: str, columns: Sequence[str]) -> str:
    """Build SQL that computes numeric and string summary statistics for string columns."""
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, count(cell) AS value_count, count(n) AS number_count,
               avg(n) AS mean_value, stddev_samp(n) AS stddev_value, min(n) AS min_value,
               max(n) AS max_value, min(cell) AS text_min, max(cell) AS text_max
        FROM (SELECT nullif({name}, '') AS cell, {number(name)} AS n FROM {from_clause})"""
        for name in columns
    )


SUMMARY_STATISTICS = build_statistics_sql(
    "taxi_trips WHERE vendorid <> ''", ["passenger_count", "trip_distance"]
)

_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in TRIP_COLUMNS
)

INGESTED_TRIPS = rf"""
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(body, '\r?\n') AS parts FROM trip_csv_files)
), split AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           array_to_string(raw, ',') = line AS sound,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields
    FROM lines WHERE line <> ''
)
SELECT file_name, {_COLUMNS_BY_HEADER}
FROM split JOIN (
    SELECT file_name, [lower(f) FOR f IN fields] AS header FROM split WHERE place = 1 AND sound
) USING (file_name)
WHERE place > 1 AND sound AND len(fields) = len(header)
"""

_CAST_EXPRESSIONS = {
    **{
        name: parse_timestamp_ntz(name)
        for name in ("pickup_datetime", "dropoff_datetime")
    },
    **{
        name: f"CASE WHEN {number(name)} = {lenient_int(name)} THEN {lenient_int(name)} END"
        for name in ("passenger_count", "pulocationid", "dolocationid")
    },
    **{
        name: number(name, "DECIMAL(19, 4)")
        for name in (
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "tolls_amount",
            "total_amount",
        )
    },
}

TYPED_TRIPS = f"""
SELECT {", ".join(f"{_CAST_EXPRESSIONS.get(name, name)} AS {name}" for name in TRIP_COLUMNS)},
       strftime({_CAST_EXPRESSIONS["pickup_datetime"]}, '%Y%m') AS pickup_month
FROM (SELECT nullif(COLUMNS(*), '') FROM taxi_trips)
WHERE {" AND ".join(f"({name} IS NULL OR {expr} IS NOT NULL)" for name, expr in _CAST_EXPRESSIONS.items())}
"""

ZONE_HOUR_DEMAND = f"""
SELECT pickuplocationid, CAST(isodow(pickup) AS INTEGER) AS pickup_weekday,
       CAST(hour(pickup) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
       avg(passengers) AS mean_passengers, avg(distance) AS mean_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY pickuplocationid) AS zone_share
FROM {TIMED_CLEAN_TRIPS} GROUP BY pickuplocationid, pickup_weekday, pickup_hour
"""

ROUTE_MATRIX = f"""
WITH routes AS (
    SELECT pickuplocationid, droplocationid, count(*) AS n, avg(distance) AS mean_distance,
           list_sort(list(date_diff('second', pickup, dropoff))) AS durations
    FROM {TIMED_CLEAN_TRIPS} WHERE dropoff > pickup GROUP BY ALL
)
SELECT r.pickuplocationid, r.droplocationid, r.n AS trip_count, r.mean_distance,
       r.durations[(r.n + 1) // 2] AS median_seconds,
       r.durations[(9 * r.n + 9) // 10] AS p90_seconds, coalesce(back.n, 0) AS return_trips
FROM routes r LEFT JOIN routes back
    ON back.pickuplocationid = r.droplocationid AND back.droplocationid = r.pickuplocationid
"""

FARE_OUTLIERS = f"""
WITH fares AS (
    SELECT pulocationid, dolocationid, pickup_datetime,
           {number("fare_amount", "DECIMAL(19, 4)")} AS fare
    FROM taxi_trips WHERE {_HAS_LOCATIONS} AND fare IS NOT NULL
), routes AS (
    SELECT pulocationid, dolocationid, list_sort(list(fare))[(count(*) + 3) // 4] AS q1,
           list_sort(list(fare))[(3 * count(*) + 3) // 4] AS q3, count(*) AS route_trips
    FROM fares GROUP BY pulocationid, dolocationid HAVING count(*) >= 10
)
SELECT * FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE fare < q1 - 3 * (q3 - q1) OR fare > q3 + 3 * (q3 - q1)
"""

PEAK_CONCURRENCY = f"""
WITH trips AS (
    SELECT vendorid, {parse_timestamp_ntz("pickup_datetime")} AS pickup,
           {parse_timestamp_ntz("dropoff_datetime")} AS dropoff
    FROM taxi_trips WHERE vendorid <> '' AND dropoff > pickup
), moments AS (
    SELECT *, sum(step) OVER (PARTITION BY vendorid ORDER BY moment) AS under_way
    FROM (
        SELECT vendorid, pickup AS moment, 1 AS step FROM trips
        UNION ALL
        SELECT vendorid, dropoff, -1 FROM trips
    )
)
SELECT vendorid, CAST(moment AS DATE) AS pickup_day, count(*) AS trip_count,
       CAST(max(under_way) AS BIGINT) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM moments WHERE step = 1 GROUP BY ALL
"""
