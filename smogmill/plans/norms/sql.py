"""DuckDB SQL equivalents of the guideline comparison jobs."""

from smogmill.plans.sql import DAILY_VALUES_CTE, HOURLY_VALUES_CTE, KEPT, NORMS_CTE

_VALUES_WITH_NORMS_CTE = f"{DAILY_VALUES_CTE}, {NORMS_CTE}, normed AS (FROM day_values JOIN norms USING (parameter))"

NORM_EXCEEDANCE_DAYS = f"""
WITH {_VALUES_WITH_NORMS_CTE}
SELECT station_id, parameter, month, norm_value, count(*) AS days,
       count(*) FILTER (day_value > norm_value) AS days_above, max(day_value) AS worst_value,
       first(day ORDER BY day_value DESC, day) AS worst_day
FROM normed GROUP BY ALL
"""

ANNUAL_NORM_COMPLIANCE = f"""
WITH {_VALUES_WITH_NORMS_CTE}
SELECT station_id, parameter, year, avg(day_value) AS annual_mean,
       count(*) / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS coverage,
       CASE WHEN coverage < 0.75 THEN 'insufficient' WHEN annual_mean > norm_value THEN 'exceeds'
            ELSE 'meets' END AS verdict
FROM (SELECT *, year(day) AS year FROM normed) WHERE parameter IN ('pm25', 'pm10', 'no2')
GROUP BY station_id, parameter, year, norm_value
"""

EXCEEDANCE_EPISODES = f"""
WITH {_VALUES_WITH_NORMS_CTE},
above AS (
    SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY station_id, parameter
                                                      ORDER BY day) AS starts
    FROM normed WHERE day_value > norm_value
)
SELECT station_id, parameter, first_day, max(day) AS last_day, count(*) AS days,
       avg(day_value) AS mean_value, max(day_value) AS peak_value
FROM (SELECT *, max(day) FILTER (starts) OVER (PARTITION BY station_id, parameter ORDER BY day)
                    AS first_day
      FROM above)
GROUP BY ALL HAVING count(*) >= 3
"""

DOMINANT_POLLUTANT = f"""
WITH {_VALUES_WITH_NORMS_CTE}
SELECT station_id, day, first(parameter ORDER BY share DESC, parameter) AS parameter,
       max(share) AS ratio, count(*) AS pollutants, count(*) FILTER (share > 1) AS pollutants_above
FROM (SELECT *, day_value / norm_value AS share FROM normed) GROUP BY station_id, day
"""

OZONE_8H_DAILY_MAX = f"""
WITH {HOURLY_VALUES_CTE},
spans AS (
    SELECT station_id, hour_start + to_hours(later) AS last_hour, avg(value) AS mean
    FROM hour_values, range(8) offsets(later) WHERE parameter = 'o3'
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT station_id, last_hour::DATE AS day, count(*) AS spans, max(mean) AS max_8h,
       max(mean) > 100 AS exceeded
FROM spans GROUP BY ALL
"""

ROLLING_24H_MEAN = f"""
WITH {KEPT}
SELECT station_id, parameter, unit, measure_date, count(*) OVER span AS readings,
       avg(value) OVER span AS mean_24h
FROM kept WINDOW span AS (PARTITION BY station_id, parameter, unit ORDER BY epoch_us(measure_date)
                          RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""
