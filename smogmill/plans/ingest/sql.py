"""DuckDB SQL for the results of the ingest jobs."""

from smogmill.plans.sql import (
    HISTORY_START,
    INGESTED_CTE,
    QUALIFY_LATEST_VERSION,
    LISTED_STATIONS_CTE,
    RECORDS_CTE,
    parse_timestamp_sql,
    parse_watermark_sql,
    parse_number_sql,
)

INCREMENTAL_INGEST = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

FEED_VALIDATION = f"""
WITH {RECORDS_CTE}
SELECT r.record_id, r.station_id, r.status, v.value, v.unit, v.parameter, v.measure_date
FROM records r LEFT JOIN valid v USING (record_id)
"""

INGEST_STATION_INSTANT_KEY = f"""
WITH {RECORDS_CTE}
SELECT station_id, measure_date, record_id, parameter, unit, value,
       count(DISTINCT [parameter]) OVER (PARTITION BY station_id, measure_date) - 1
           AS parameters_lost
FROM valid QUALIFY record_id = max(record_id) OVER (PARTITION BY station_id, measure_date)
"""

CREATE_AND_LOAD_TABLES = """
SELECT table_name, station_id, count(*) AS row_count, count(*) - count(value) AS null_values,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT 'measurements' AS table_name, station_id, value, measure_date::DATE AS day
      FROM measurements
      UNION ALL SELECT 'daily_averages', station_id, avg_value, day FROM daily_averages)
GROUP BY ALL
"""

CHECKPOINT_ADVANCE = f"""
WITH {LISTED_STATIONS_CTE}, {RECORDS_CTE},
moves AS (
    SELECT station_id, strftime(max(measure_date), '%Y-%m-%dT%H:%M:%SZ') AS moved_to
    FROM valid JOIN listed USING (station_id) LEFT JOIN station_checkpoints USING (station_id)
    WHERE date_trunc('second', measure_date) > coalesce({parse_watermark_sql("last_date")}, {HISTORY_START})
    GROUP BY station_id
)
SELECT station_id, last_date AS old_mark, coalesce(moved_to, last_date) AS new_mark,
       moved_to IS NOT NULL AS advanced
FROM station_checkpoints FULL JOIN moves USING (station_id)
"""

CHECKPOINT_AUDIT = f"""
SELECT station_id, {parse_watermark_sql("last_date")} AS mark, newest,
       (epoch(mark) - epoch(newest))::BIGINT AS drift_seconds,
       CASE WHEN newest IS NULL THEN 'no_readings' WHEN mark IS NULL THEN 'no_checkpoint'
            WHEN mark > newest THEN 'ahead' WHEN mark < newest THEN 'behind'
            ELSE 'in_step' END AS status
FROM station_checkpoints FULL JOIN (
    SELECT station_id, date_trunc('second', max(measure_date)) AS newest
    FROM measurements GROUP BY station_id) USING (station_id)
"""

CHECKPOINT_REWIND = f"""
SELECT station_id, last_date AS old_mark, strftime(stored_until, '%Y-%m-%dT%H:%M:%SZ') AS new_mark
FROM station_checkpoints c, LATERAL (
    SELECT greatest(max(measure_date), {HISTORY_START}) AS stored_until
    FROM measurements m WHERE m.station_id = c.station_id)
WHERE {parse_watermark_sql("last_date")} > stored_until AND station_id IN (SELECT station_id FROM measurements)
"""

INGEST_SKIPPED_READINGS = f"""
WITH {LISTED_STATIONS_CTE}, {RECORDS_CTE},
skipped AS (
    SELECT *, CASE WHEN station_id NOT IN (SELECT station_id FROM listed) THEN 'unlisted'
                   WHEN measure_date < {HISTORY_START} THEN 'before_history'
                   ELSE 'before_mark' END AS reason
    FROM valid LEFT JOIN station_checkpoints USING (station_id)
    WHERE reason = 'unlisted' OR measure_date < coalesce({parse_watermark_sql("last_date")}, {HISTORY_START})
    {QUALIFY_LATEST_VERSION}
)
SELECT s.station_id, reason, count(*) AS readings, count(*) - count(m.station_id) AS missing,
       count(m.station_id) FILTER (m.value IS DISTINCT FROM s.value) AS differing,
       min(s.measure_date) AS first_instant, max(s.measure_date) AS last_instant
FROM skipped s LEFT JOIN measurements m
  ON m.station_id = s.station_id AND m.measure_date = s.measure_date
 AND m.parameter IS NOT DISTINCT FROM s.parameter
GROUP BY ALL
"""

CHECKPOINT_RESTORE = f"""
WITH objects AS (
    SELECT file_id, if(try(json_type(body)) = 'OBJECT', body, '{{}}') AS body FROM checkpoint_files
),
members AS (
    SELECT file_id, unnest(json_keys(body)) AS station_id, unnest(body ->> '$.*') AS last_date,
           generate_subscripts(json_keys(body), 1) AS place
    FROM objects
),
last_members AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY file_id, station_id)
)
SELECT station_id, last_date, file_id, count(*) OVER (PARTITION BY station_id) AS copies
FROM last_members WHERE {parse_watermark_sql("last_date")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY last_date DESC, file_id DESC) = 1
"""

INGEST_RUN_METRICS = f"""
WITH {RECORDS_CTE},
firsts AS (SELECT min(record_id) FROM valid GROUP BY station_id, parameter, measure_date),
deliveries AS (SELECT record_id, count(*) AS copies FROM feed_records GROUP BY record_id)
SELECT date_trunc('hour', fetched_at) AS run_hour, sum(copies)::BIGINT AS delivered,
       count(*) AS records, count(DISTINCT station_id) AS stations,
       count(*) FILTER (status <> 'valid') AS rejected,
       count(*) FILTER (record_id IN (FROM firsts)) AS new_readings,
       count(*) FILTER (status = 'valid' AND record_id NOT IN (FROM firsts)) AS seen_again
FROM records JOIN deliveries USING (record_id) GROUP BY run_hour
"""

FEED_CORRECTIONS = f"""
WITH {RECORDS_CTE}
SELECT record_id, station_id, parameter, measure_date, row_number() OVER w AS version,
       lag(value) OVER w AS old_value, value AS new_value,
       (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 1e6 AS seconds_later
FROM valid WINDOW w AS (PARTITION BY station_id, parameter, measure_date ORDER BY record_id)
QUALIFY old_value <> new_value
"""

FEED_LATE_ARRIVALS = f"""
WITH {RECORDS_CTE},
delays AS (
    SELECT station_id, (epoch_us(fetched_at) - epoch_us(measure_date)) / 1e6 AS delay,
           measure_date < max(measure_date) OVER (
               PARTITION BY station_id ORDER BY epoch_us(fetched_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS behind
    FROM records WHERE measure_date IS NOT NULL
)
SELECT station_id, count(*) AS records, count(*) FILTER (delay > 86400) AS over_a_day,
       count(*) FILTER (behind) AS behind_mark, median(delay) AS median_delay,
       max(delay) AS max_delay
FROM delays GROUP BY station_id
"""

FEED_VALUE_COUNTS = """
SELECT f.parameter.name AS parameter, value, count(*) AS occurrences,
       count(DISTINCT station_id) AS stations,
       count(*) / sum(count(*)) OVER (PARTITION BY f.parameter.name) AS share
FROM feed_records f GROUP BY f.parameter.name, value
"""

INGEST_PAGE_PLAN = f"""
WITH {RECORDS_CTE},
pending AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measure_date, record_id) - 1 AS n
    FROM records LEFT JOIN station_checkpoints USING (station_id)
    WHERE measure_date >= coalesce({parse_watermark_sql("last_date")}, {HISTORY_START})
)
SELECT station_id, n // 50000 + 1 AS run_no, n // 1000 % 50 + 1 AS page, count(*) AS records,
       min(measure_date) AS first_instant, max(measure_date) AS last_instant,
       arg_max(record_id, n) AS last_record_id
FROM pending GROUP BY ALL
"""

PERIOD_DURATIONS = r"""
WITH units(spellings, length) AS (
    VALUES ('ms|(millisecond|msecond|msec)s?', 1::DOUBLE), ('s|(second|sec)s?', 1e3),
           ('m|(minute|min)s?', 6e4), ('h|hours?', 36e5), ('d|days?', 864e5),
           ('w|weeks?', 7 * 864e5), ('mo|months?', 30 * 864e5), ('y|years?', 365 * 864e5)
),
periods AS (SELECT DISTINCT record_id, period.duration FROM feed_records),
terms AS (
    SELECT duration,
           unnest(regexp_extract_all(if(duration = '0', '', duration) || ' 0s', '\S+')) AS term
    FROM (SELECT DISTINCT duration FROM periods)
),
totals AS (
    SELECT duration, sum(try_cast(regexp_extract(term, '-?\d+') AS DOUBLE) * length) AS total
    FROM terms LEFT JOIN units ON regexp_full_match(term, '-?\d+(' || spellings || ')')
    GROUP BY duration HAVING count(length) = count(*)
)
SELECT record_id, total AS milliseconds, round(total / 1e3, 12) AS seconds,
       round(total / 36e5, 12) AS hours, round(total / 864e5, 12) AS days
FROM periods LEFT JOIN totals USING (duration)
"""

_PAGES_CTE = """
arrays AS (
    SELECT * EXCLUDE (body), if(try(json_type(body)) = 'ARRAY', body, NULL) -> '$[*]' AS items
    FROM feed_pages
)"""

_READ_ELEMENTS_CTE = f"""{_PAGES_CTE},
run_pages AS (
    SELECT *, min(page) FILTER (page <= 50 AND coalesce(len(items), 0) = 0)
                  OVER (PARTITION BY station_id, run_no) AS stop_page,
           page < coalesce(stop_page, 51) AS is_read
    FROM arrays
),
elements AS (
    SELECT station_id, run_no, page_id, place, e ->> '$.parameter.name' AS parameter,
           {parse_timestamp_sql("(e ->> '$.period.datetime_from.utc')")} AS measure_date,
           ({parse_number_sql("(e ->> '$.value')")})::FLOAT AS value, e ->> '$.parameter.units' AS unit
    FROM (SELECT station_id, run_no, page_id, unnest(items) AS e,
                 generate_subscripts(items, 1) AS place
          FROM run_pages WHERE is_read)
    WHERE json_type(e, '$.parameter') = 'OBJECT' AND value IS NOT NULL
      AND measure_date >= {HISTORY_START}
)"""

PAGE_BACKFILL_INGEST = f"""
WITH {_READ_ELEMENTS_CTE}
SELECT station_id, parameter, measure_date, value, unit, page_id FROM elements
QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter, measure_date ORDER BY page_id DESC, place DESC) = 1
"""

INGEST_RESUME_POINTS = f"""
WITH {_READ_ELEMENTS_CTE}
SELECT station_id, run_no, stop_page,
       CASE WHEN stop_page IS NULL THEN 'unfinished'
            WHEN bool_or(page = stop_page AND items IS NULL) THEN 'failed'
            ELSE 'complete' END AS outcome,
       count(DISTINCT page) FILTER (is_read) AS pages_read,
       (SELECT coalesce(max(measure_date), {HISTORY_START}) FROM elements e
        WHERE e.station_id = p.station_id AND e.run_no <= p.run_no) AS resume_from
FROM run_pages p GROUP BY station_id, run_no, stop_page
"""

PAGE_JSON_QUERY = f"""
WITH {_PAGES_CTE}
SELECT page_id, len(items) AS records,
       [e ->> '$.parameter.name' FOR e IN items
        IF json_type(e, '$.parameter.name') = 'VARCHAR'] AS parameters,
       [f ->> '$' FOR f IN flatten([json_extract(e, '$.flags[*]') FOR e IN items])
        IF json_type(f) = 'VARCHAR'] AS flags,
       [(e ->> '$.value')::DOUBLE FOR e IN items
        IF (e ->> '$.parameter.name') = 'pm25'
           AND json_type(e, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')] AS pm25_values,
       [e ->> '$.period.datetime_from.utc' FOR e IN items
        IF json_type(e, '$.period.datetime_from.utc') = 'VARCHAR'
           AND json_type(e, '$.parameter.units') = 'VARCHAR'
           AND contains(e ->> '$.parameter.units', 'g/m³')] AS mass_instants
FROM arrays
"""
