"""DuckDB reference queries for the report jobs."""

from smogmill.plans.sql import (
    WHITESPACE_CHARS,
    LISTED_STATIONS_CTE,
    MICROGRAM_UNITS,
    NORMS_CTE,
)

STATION_REPORT = f"""
WITH {NORMS_CTE}
SELECT station_id, name, day, avg_value, unit, parameter,
       coalesce(first_value(name) OVER chart, 'None') || ' (ID: ' || station_id || ')' AS title,
       parameter || ' (' || coalesce(first_value(unit) OVER line, 'None') || ')' AS label,
       norm_value, if(norm_value IS NULL, NULL, 'WHO norm (' || parameter || ')') AS norm_label
FROM daily_averages LEFT JOIN norms USING (parameter)
WINDOW chart AS (PARTITION BY station_id ORDER BY parameter, day, name, unit),
       line AS (PARTITION BY station_id, parameter ORDER BY day, name, unit)
QUALIFY parameter IS NOT NULL
"""

REPORT_UNIT_AUDIT = f"""
WITH points AS (
    SELECT *, if(unit IN {MICROGRAM_UNITS}, 'ug/m3', unit) AS plain_unit,
           first_value(plain_unit) OVER (
               PARTITION BY station_id, parameter ORDER BY day, name, unit) AS first_unit
    FROM ({STATION_REPORT})
)
SELECT station_id, parameter, unit, count(*) AS points, min(day) AS first_day,
       max(day) AS last_day, label, plain_unit IS DISTINCT FROM first_unit AS mislabelled,
       norm_value IS NOT NULL AND plain_unit IS DISTINCT FROM 'ug/m3' AS unlike_norm
FROM points WHERE mislabelled OR unlike_norm GROUP BY ALL
"""

REPORT_SORTED_EXPORT = """
SELECT row_number() OVER (ORDER BY station_id, parameter, day, name, unit) AS row_no,
       station_id, parameter, strftime(day, '%Y-%m-%d') AS day_text, name, unit, avg_value
FROM daily_averages
"""

REPORT_STATION_PARAMETER_GRID = """
WITH stations AS (
    SELECT station_id, row_number() OVER (ORDER BY station_id) AS station_no
    FROM daily_averages GROUP BY station_id
),
parameters AS (
    SELECT parameter, row_number() OVER (ORDER BY min(station_id), parameter) AS parameter_no
    FROM daily_averages WHERE parameter IS NOT NULL GROUP BY parameter
)
SELECT station_id, parameter, station_no, parameter_no, count(day) AS points,
       count(day) > 0 AS plotted
FROM (SELECT * FROM stations, parameters) LEFT JOIN daily_averages USING (station_id, parameter)
GROUP BY ALL
"""

SHORT_LIST_SERIES = f"""
WITH {LISTED_STATIONS_CTE}
SELECT station_id, name, day, unit, avg_value FROM daily_averages
WHERE parameter = 'pm25'
  AND station_id IN (SELECT trim(line, {WHITESPACE_CHARS}) FROM entries WHERE list_name = 'short')
"""

CHART_CONTENTS = f"""
WITH {NORMS_CTE}
SELECT station_id, count(DISTINCT parameter) AS lines,
       count(DISTINCT parameter) FILTER (norm_value IS NOT NULL) AS norm_lines,
       count(DISTINCT (parameter, day)) FILTER (parameter IS NOT NULL AND isfinite(avg_value))
           AS point_count
FROM daily_averages LEFT JOIN norms USING (parameter) GROUP BY station_id
"""
