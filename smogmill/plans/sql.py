"""Common table expressions shared by the DuckDB reference queries.

The SQL is deliberately naive, using whole-group windows and all-pairs joins, so that the tests can
check each job against an independent reference implementation.
"""

WHITESPACE_CHARS = "(' ' || chr(9) || chr(10) || chr(13))"
MICROGRAM_UNITS = "('µg/m³', 'μg/m³', 'ug/m3')"
HISTORY_START = "TIMESTAMPTZ '2016-01-01 00:00:00+00'"

_DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string as a timestamp, or null if invalid."""
    pattern = _DATE_TIME_PATTERN + r"(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def parse_watermark_sql(expr: str) -> str:
    """Return SQL that parses a checkpoint watermark as a timestamp, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE_TIME_PATTERN}Z') THEN {parse_timestamp_sql(expr)} END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a numeric string as a double, or null if invalid."""
    normalized = f"lower(trim({expr}, {WHITESPACE_CHARS}))"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf"
    return f"CASE WHEN regexp_full_match({normalized}, '{pattern}') THEN try_cast({normalized} AS DOUBLE) END"


LISTED_STATIONS_CTE = f"""
entries AS (
    SELECT *, string_split(trim(line, {WHITESPACE_CHARS}), ';') AS fields
    FROM station_lines WHERE trim(line, {WHITESPACE_CHARS}) <> '' AND line NOT LIKE '#%'
),
listed AS (
    SELECT fields[1] AS station_id, fields[2] AS name FROM entries WHERE list_name = 'main'
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_id) = 1
)"""

RECORDS_CTE = f"""
parsed AS (
    SELECT record_id, station_id, fetched_at, {parse_number_sql("f.value")} AS exact_value,
           f.parameter.units AS unit, f.parameter.name AS parameter,
           f.parameter IS NULL AS lacks_parameter,
           {parse_timestamp_sql("period.datetime_from.utc")} AS measure_date
    FROM feed_records f QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
records AS (
    SELECT *, exact_value::FLOAT AS value,
           CASE WHEN measure_date IS NULL THEN 'bad_date' WHEN exact_value IS NULL THEN 'bad_value'
                WHEN lacks_parameter THEN 'no_parameter' ELSE 'valid' END AS status
    FROM parsed
),
valid AS (SELECT * FROM records WHERE status = 'valid')"""

QUALIFY_LATEST_VERSION = """
QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter, measure_date ORDER BY record_id DESC NULLS LAST) = 1"""

INGESTED_CTE = f"""{LISTED_STATIONS_CTE}, {RECORDS_CTE},
ingested AS (
    SELECT station_id, name, value, unit, parameter, measure_date FROM (
        SELECT * FROM measurements
        UNION ALL BY NAME
        SELECT * FROM valid JOIN listed USING (station_id)
            LEFT JOIN station_checkpoints USING (station_id)
        WHERE measure_date >= coalesce({parse_watermark_sql("last_date")}, {HISTORY_START})
    ) {QUALIFY_LATEST_VERSION}
)"""

KEPT = """
kept AS (
    SELECT *, measure_date::DATE AS day, date_trunc('hour', measure_date) AS hour_start
    FROM measurements WHERE value BETWEEN 0 AND 1000
)"""

HOURLY_VALUES_CTE = f"""{KEPT},
hour_values AS (
    SELECT station_id, parameter, hour_start, avg(value) AS value
    FROM kept WHERE unit IN {MICROGRAM_UNITS} GROUP BY ALL
)"""

NORMS_CTE = """
norms(parameter, norm_value) AS (
    VALUES ('pm25', 5::DOUBLE), ('pm10', 15), ('o3', 100), ('no2', 10), ('so2', 40), ('co', 4000)
)"""

DAILY_VALUES_CTE = f"""
day_values AS (
    SELECT station_id, parameter, day, date_trunc('month', day)::DATE AS month,
           avg(avg_value) AS day_value
    FROM daily_averages
    WHERE avg_value BETWEEN 0 AND 1000 AND unit IN {MICROGRAM_UNITS} AND parameter IS NOT NULL
    GROUP BY ALL
)"""

LATEST_LOCATIONS_CTE = """
locations AS (
    SELECT * FROM location_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC) = 1
)"""
