"""DuckDB SQL for the final state of each streaming output table after the full feed is processed."""

from smogmill.plans.sql import (
    HISTORY_START,
    QUALIFY_LATEST_VERSION,
    LISTED_STATIONS_CTE,
    MICROGRAM_UNITS,
    RECORDS_CTE,
)

_ON_TIME_CTES = f"""{RECORDS_CTE},
timely AS (SELECT * FROM valid WHERE measure_date >= fetched_at - INTERVAL 24 HOURS),
concentrations AS (
    SELECT * FROM timely WHERE unit IN {MICROGRAM_UNITS} AND exact_value BETWEEN 0 AND 1000
)"""

STREAM_INGEST = f"""
WITH {LISTED_STATIONS_CTE}, {RECORDS_CTE}
SELECT station_id, name, value, unit, parameter, measure_date, record_id
FROM valid JOIN listed USING (station_id) WHERE measure_date >= {HISTORY_START} {QUALIFY_LATEST_VERSION}
"""

STREAM_DAILY_AVERAGE = f"""
WITH {_ON_TIME_CTES}
SELECT station_id, parameter, unit, measure_date::DATE AS day, avg(value) AS avg_value,
       count(*) AS readings
FROM (SELECT * FROM timely {QUALIFY_LATEST_VERSION}) WHERE value BETWEEN 0 AND 1000 GROUP BY ALL
"""

STREAM_LATEST_STATE = f"""
WITH {RECORDS_CTE}
SELECT station_id, parameter, record_id, measure_date, value, unit,
       max(fetched_at) OVER (PARTITION BY station_id, parameter) AS last_fetched_at
FROM valid QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter ORDER BY measure_date DESC, record_id DESC) = 1
"""

STREAM_OZONE_ALERTS = f"""
WITH {_ON_TIME_CTES}
SELECT station_id, span_start, span_start + INTERVAL 8 HOURS AS span_end, count(*) AS records,
       avg(exact_value) AS mean_value
FROM (SELECT *, date_trunc('hour', measure_date) - to_hours(earlier) AS span_start
      FROM concentrations, range(8) offsets(earlier) WHERE parameter = 'o3')
GROUP BY ALL HAVING count(DISTINCT earlier) >= 6 AND mean_value > 100
"""

STREAM_UPTIME_SESSIONS = f"""
WITH {RECORDS_CTE},
fetches AS (
    SELECT station_id, fetched_at, fetched_at > lag(fetched_at) OVER (
               PARTITION BY station_id ORDER BY fetched_at) + INTERVAL 150 MINUTES AS after_outage
    FROM records
)
SELECT station_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) AS records
FROM (SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY station_id ORDER BY fetched_at)
                    AS outages
      FROM fetches)
GROUP BY station_id, outages
"""

STREAM_PM_PAIRS = f"""
WITH {_ON_TIME_CTES}
SELECT a.record_id AS pm25_record_id, b.record_id AS pm10_record_id, station_id, measure_date,
       a.exact_value AS pm25, b.exact_value AS pm10, a.exact_value > b.exact_value AS implausible
FROM concentrations a JOIN concentrations b USING (station_id, measure_date)
WHERE a.parameter = 'pm25' AND b.parameter = 'pm10'
  AND abs(epoch_us(a.fetched_at) - epoch_us(b.fetched_at)) <= 6 * 36e8
"""
