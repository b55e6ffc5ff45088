"""DuckDB SQL equivalents of the data quality jobs."""

from smogmill.plans.sql import KEPT, MICROGRAM_UNITS

OUTLIER_AUDIT = """
SELECT station_id, parameter, count(*) AS readings,
       count(*) FILTER (value BETWEEN 0 AND 1000) AS kept, count(*) FILTER (value < 0) AS too_low,
       count(*) FILTER (value > 1000 AND NOT isnan(value)) AS too_high,
       count(*) FILTER (isnan(value)) AS nan_values, count(*) - count(value) AS null_values,
       min(abs(value)) FILTER (value BETWEEN 0 AND 1000) AS min_kept,
       max(abs(value)) FILTER (value BETWEEN 0 AND 1000) AS max_kept
FROM measurements GROUP BY ALL
"""

DAILY_COMPLETENESS = f"""
WITH {KEPT},
grid AS (
    SELECT * FROM (SELECT DISTINCT station_id, parameter FROM measurements),
                  (SELECT DISTINCT measure_date::DATE AS day FROM measurements)
    WHERE parameter IS NOT NULL
)
SELECT station_id, parameter, day, count(DISTINCT hour_start) AS hours,
       CASE WHEN hours >= 18 THEN 'complete' WHEN hours > 0 THEN 'partial'
            ELSE 'missing' END AS status
FROM grid LEFT JOIN kept USING (station_id, parameter, day) GROUP BY station_id, parameter, day
"""

READING_GAPS = """
SELECT station_id, parameter,
       lag(measure_date) OVER (PARTITION BY station_id, parameter ORDER BY measure_date)
           AS gap_start,
       measure_date AS gap_end,
       ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 36e8)::BIGINT - 1 AS missing_hours
FROM measurements WHERE parameter IS NOT NULL QUALIFY missing_hours > 0
"""

REFETCH_RANGES = f"""
WITH holes AS ({READING_GAPS}),
openings AS (
    SELECT DISTINCT station_id, gap_start AS fetch_from FROM holes h
    WHERE NOT EXISTS (FROM holes e WHERE e.station_id = h.station_id
                      AND e.gap_start < h.gap_start AND e.gap_end >= h.gap_start)
)
SELECT h.station_id, fetch_from, max(gap_end) AS fetch_to, count(*) AS gaps
FROM holes h ASOF JOIN openings o ON o.station_id = h.station_id AND gap_start >= fetch_from
GROUP BY ALL
"""

CO_RANGE_LOSSES = f"""
SELECT station_id, measure_date::DATE AS day, count(*) AS readings,
       count(*) FILTER (value > 1000) AS dropped, avg(mass) FILTER (value <= 1000) AS kept_mean,
       avg(mass) AS full_mean,
       full_mean > 4000 AND (kept_mean > 4000) IS NOT TRUE AS hides_exceedance
FROM (SELECT *, value * CASE WHEN unit IN {MICROGRAM_UNITS} THEN 1 WHEN unit = 'mg/m³' THEN 1000
                             WHEN unit = 'ppb' THEN 1.145e0 WHEN unit = 'ppm' THEN 1145 END AS mass
      FROM measurements WHERE parameter = 'co' AND value <> 9999)
WHERE mass BETWEEN 0 AND 50000 GROUP BY station_id, day HAVING dropped > 0
"""

STUCK_SENSOR_RUNS = f"""
WITH {KEPT},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, parameter, unit ORDER BY measure_date)
            - row_number() OVER (PARTITION BY station_id, parameter, unit, abs(value)
                                 ORDER BY measure_date) AS island
    FROM kept
)
SELECT station_id, parameter, unit, min(measure_date) AS first_instant,
       max(measure_date) AS last_instant, abs(value) AS value, count(*) AS readings
FROM islands GROUP BY station_id, parameter, unit, abs(value), island HAVING count(*) >= 6
"""

ROBUST_SPIKES = f"""
WITH {KEPT},
centred AS (
    SELECT *, median(value::DOUBLE) OVER (PARTITION BY station_id, parameter, unit) AS median_value
    FROM kept
)
SELECT station_id, parameter, unit, measure_date, value, median_value,
       median(abs(value - median_value)) OVER series AS mad, (value - median_value) / mad AS score
FROM centred WINDOW series AS (PARTITION BY station_id, parameter, unit)
QUALIFY count(*) OVER series >= 24 AND mad > 0 AND abs(value - median_value) > 10 * mad
"""
