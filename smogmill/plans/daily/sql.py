"""DuckDB reference queries for the daily jobs."""

from smogmill.plans.ingest.sql import PAGE_BACKFILL_INGEST
from smogmill.plans.sql import (
    WHITESPACE_CHARS,
    HISTORY_START,
    INGESTED_CTE,
    QUALIFY_LATEST_VERSION,
    LISTED_STATIONS_CTE,
    MICROGRAM_UNITS,
    NORMS_CTE,
    RECORDS_CTE,
)


def _daily_means_cte(source_table: str) -> str:
    return f"""
means AS (
    SELECT station_id, name, measure_date::DATE AS day, avg(value)::FLOAT AS avg_value, unit,
           parameter, count(*) AS readings, avg(value) AS mean
    FROM {source_table} WHERE value BETWEEN 0 AND 1000 GROUP BY ALL
)"""


_STORED_VS_FRESH_CTE = """
sides AS (
    SELECT station_id, name, day, unit, parameter, bool_or(readings IS NULL) AS is_stored,
           max(avg_value) FILTER (readings IS NULL) AS stored_value, max(mean) AS fresh_value
    FROM (FROM daily_averages UNION ALL BY NAME FROM means) GROUP BY ALL
)"""

DAILY_AVERAGE = f"WITH {_daily_means_cte('measurements')} SELECT * EXCLUDE (readings, mean) FROM means"

DAILY_AVERAGE_UPSERT = f"""
WITH {_daily_means_cte("measurements")}, {_STORED_VS_FRESH_CTE}
SELECT station_id, name, day, coalesce(fresh_value::FLOAT, stored_value) AS avg_value, unit,
       parameter, CASE WHEN fresh_value IS NULL THEN 'kept' WHEN is_stored THEN 'replaced'
                       ELSE 'inserted' END AS change
FROM sides
"""

SCHEDULED_CYCLE = f"""
WITH {INGESTED_CTE}, {_daily_means_cte("ingested")}, {_STORED_VS_FRESH_CTE}, {NORMS_CTE}
SELECT station_id, name, day, coalesce(fresh_value::FLOAT, stored_value) AS avg_value, unit,
       parameter, norm_value
FROM sides LEFT JOIN norms USING (parameter) WHERE parameter IS NOT NULL
"""

DAILY_TABLE_RECONCILE = f"""
WITH {_daily_means_cte("measurements")}, {_STORED_VS_FRESH_CTE}
SELECT station_id, name, day, unit, parameter,
       CASE WHEN NOT is_stored THEN 'missing' WHEN fresh_value IS NULL THEN 'orphan'
            WHEN stored_value IS NULL OR isnan(stored_value)
                 OR abs(stored_value - fresh_value) > 0.001 THEN 'stale' END AS status,
       stored_value, fresh_value
FROM sides SEMI JOIN (SELECT station_id, measure_date::DATE AS day FROM measurements)
    USING (station_id, day)
WHERE status IS NOT NULL
"""

DAILY_AVERAGE_STATION_DAY_KEY = f"""
WITH {_daily_means_cte("measurements")}
SELECT * EXCLUDE (readings, mean), count(*) OVER (PARTITION BY station_id, day) - 1 AS groups_lost
FROM means QUALIFY row_number() OVER (
    PARTITION BY station_id, day
    ORDER BY parameter DESC NULLS LAST, unit DESC NULLS LAST, name DESC NULLS LAST) = 1
"""

DAILY_AVERAGE_TOUCHED_DAYS = f"""
WITH {LISTED_STATIONS_CTE}, {RECORDS_CTE},
arrivals AS (SELECT * FROM valid JOIN listed USING (station_id)),
merged AS (SELECT * FROM (FROM measurements UNION ALL BY NAME FROM arrivals) {QUALIFY_LATEST_VERSION}),
{_daily_means_cte("merged")}
SELECT * EXCLUDE (mean)
FROM means SEMI JOIN (SELECT station_id, measure_date::DATE AS day FROM arrivals)
    USING (station_id, day)
"""

DAILY_AVERAGE_LOCAL_DAY = """
SELECT *, ((epoch(timezone('Europe/Warsaw', (day + 1)::TIMESTAMP))
            - epoch(timezone('Europe/Warsaw', day::TIMESTAMP))) / 3600)::INT AS day_hours
FROM (SELECT station_id, name, timezone('Europe/Warsaw', measure_date)::DATE AS day,
             avg(value)::FLOAT AS avg_value, unit, parameter, count(*) AS readings
      FROM measurements WHERE value BETWEEN 0 AND 1000 GROUP BY ALL)
"""

DAILY_AVERAGE_COMMON_UNIT = f"""
WITH pollutants(pollutant, per_ppb, per_ppm, highest) AS (
    VALUES ('pm25', NULL, NULL, 1000), ('pm10', NULL, NULL, 1000), ('o3', 1.96e0, 1960, 1000),
           ('no2', 1.88e0, 1880, 1000), ('so2', 2.62e0, 2620, 1000), ('co', 1.145e0, 1145, 50000)
),
factors AS (
    SELECT *, CASE WHEN unit IN {MICROGRAM_UNITS} THEN 1 WHEN unit = 'mg/m³' THEN 1000
                   WHEN unit = 'ppb' THEN per_ppb WHEN unit = 'ppm' THEN per_ppm END AS factor
    FROM measurements JOIN pollutants ON pollutant = lower(trim(parameter, {WHITESPACE_CHARS}))
)
SELECT station_id, pollutant AS parameter, measure_date::DATE AS day,
       avg(value * factor) AS avg_value, count(*) AS readings,
       count(*) FILTER (factor <> 1) AS converted
FROM factors WHERE value * factor BETWEEN 0 AND highest GROUP BY ALL
"""

FIRST_RUN_FROM_CATALOGUE = f"""
WITH {RECORDS_CTE},
discovered AS (
    SELECT id::VARCHAR AS station_id, nullif(first(name ORDER BY entry_id), '') AS name
    FROM location_records
    WHERE crawl = (SELECT max(crawl) FROM location_records) AND country_id = 77
      AND locality IN (SELECT locality FROM wanted_localities)
    GROUP BY id
),
delivered AS (
    FROM ({PAGE_BACKFILL_INGEST})
    UNION ALL BY NAME FROM valid WHERE measure_date >= {HISTORY_START}
),
merged AS (SELECT * FROM delivered JOIN discovered USING (station_id) {QUALIFY_LATEST_VERSION}),
{_daily_means_cte("merged")}
SELECT * EXCLUDE (mean) FROM means
"""

DAILY_CSV_EXCHANGE = """
SELECT station_id, if(month(day) % 2 = 1, coalesce(name, ''), NULL) AS name, day, avg_value,
       coalesce(unit, '') AS unit, coalesce(parameter, '') AS parameter,
       if(month(day) % 2 = 1, ['station_id', 'name', 'day', 'avg_value', 'unit', 'parameter'],
          ['day', 'parameter', 'unit', 'avg_value', 'station_id']) AS header
FROM daily_averages
"""
