"""DuckDB SQL for the results of the trend analyses."""

from smogmill.plans.sql import (
    DAILY_VALUES_CTE,
    HOURLY_VALUES_CTE,
    KEPT,
    LATEST_LOCATIONS_CTE,
)

SERIES_DAYS = """
series_days AS (
    SELECT station_id, parameter, unit, day, avg(avg_value) AS day_value
    FROM daily_averages WHERE avg_value BETWEEN 0 AND 1000 GROUP BY ALL
)"""

CUMULATIVE_EXPOSURE = f"""
WITH {SERIES_DAYS}
SELECT *, sum(day_value) OVER w AS running_total, count(*) OVER w AS days_so_far
FROM series_days WINDOW w AS (PARTITION BY station_id, parameter, unit, year(day) ORDER BY day)
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH {SERIES_DAYS},
months AS (
    SELECT station_id, parameter, unit, date_trunc('month', day)::DATE AS month, count(*) AS days,
           avg(day_value) AS monthly_mean
    FROM series_days GROUP BY ALL HAVING count(*) >= 15
)
SELECT m.*, p.monthly_mean AS previous_mean, m.monthly_mean / nullif(p.monthly_mean, 0) AS ratio
FROM months m LEFT JOIN months p
  ON p.station_id = m.station_id AND p.parameter IS NOT DISTINCT FROM m.parameter
 AND p.unit IS NOT DISTINCT FROM m.unit AND p.month = m.month - INTERVAL 12 MONTHS
"""

HOURLY_GAP_FILL = f"""
WITH {KEPT},
hours AS (
    SELECT station_id, parameter, unit, hour_start, avg(value) AS value FROM kept GROUP BY ALL
),
steps AS (
    SELECT *, lead(value) OVER w AS next_value,
           date_diff('hour', hour_start, lead(hour_start) OVER w) AS width
    FROM hours WINDOW w AS (PARTITION BY station_id, parameter, unit ORDER BY hour_start)
)
SELECT *, false AS interpolated FROM hours
UNION ALL
SELECT station_id, parameter, unit, hour_start + to_hours(k),
       (value * (width - k) + next_value * k) / width, true
FROM steps, range(1, 7) empty_hours(k) WHERE k < width AND width <= 7
"""

HOURLY_WIDE_TABLE = f"""
WITH {HOURLY_VALUES_CTE}
SELECT *, pm25 / nullif(pm10, 0) AS fine_share
FROM (PIVOT hour_values ON parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co') USING max(value))
WHERE coalesce(pm25, pm10, o3, no2, so2, co) IS NOT NULL
"""

POLLUTANT_CORRELATION = f"""
WITH {HOURLY_VALUES_CTE}
SELECT station_id, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS hours,
       if(least(count(DISTINCT a.value), count(DISTINCT b.value)) > 1, corr(a.value, b.value), NULL)
           AS correlation
FROM hour_values a JOIN hour_values b USING (station_id, hour_start)
WHERE a.parameter < b.parameter GROUP BY ALL HAVING count(*) >= 24
"""

WORST_STATIONS_MONTHLY = f"""
WITH {DAILY_VALUES_CTE}
SELECT parameter, month,
       row_number() OVER (PARTITION BY parameter, month ORDER BY avg(day_value) DESC, station_id)
           AS place,
       station_id, avg(day_value) AS monthly_mean, count(*) AS days
FROM day_values GROUP BY parameter, month, station_id HAVING count(*) >= 20 QUALIFY place <= 10
"""

LOCALITY_ROLLUP = f"""
WITH {DAILY_VALUES_CTE}, {LATEST_LOCATIONS_CTE}
SELECT parameter, month, area.*, count(DISTINCT station_id) AS stations, count(*) AS station_days,
       avg(day_value) AS mean_value
FROM day_values LEFT JOIN locations l ON station_id = id::VARCHAR, LATERAL (VALUES
    ('locality', l.country_id, l.locality), ('country', l.country_id, NULL), ('all', NULL, NULL)
) area(scope, country_id, locality)
GROUP BY ALL
"""

WEEKLY_HOUR_PROFILE = f"""
WITH {KEPT}
SELECT parameter, unit, isodow(day) AS weekday, hour(measure_date) AS hour, count(*) AS readings,
       count(DISTINCT station_id) AS stations, avg(value) AS mean_value,
       list_sort(list(value::DOUBLE))[(50 * count(*) + 99) // 100] AS p50,
       list_sort(list(value::DOUBLE))[(95 * count(*) + 99) // 100] AS p95
FROM kept GROUP BY ALL
"""

ACTIVE_STATIONS = """
SELECT d.parameter, d.day, row_count,
       count(DISTINCT station_id) FILTER (r.day > d.day - 7) AS stations_7d,
       count(DISTINCT station_id) AS stations_30d
FROM (SELECT parameter, day, count(*) AS row_count FROM daily_averages GROUP BY ALL) d
JOIN daily_averages r ON r.parameter = d.parameter AND r.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
"""
