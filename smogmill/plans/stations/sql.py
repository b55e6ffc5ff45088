"""DuckDB SQL for the results of the station jobs."""

from smogmill.plans.sql import LISTED_STATIONS_CTE, LATEST_LOCATIONS_CTE

STATION_DISCOVERY = """
SELECT id::VARCHAR AS station_id, name FROM location_records
WHERE crawl = (SELECT max(crawl) FROM location_records) AND country_id = 77
  AND locality IN (SELECT locality FROM wanted_localities)
"""

STATION_LIST_PARSE = f"""
WITH {LISTED_STATIONS_CTE}
SELECT line_id, list_name, fields[1] AS station_id, fields[2] AS name, len(fields) AS field_count,
       regexp_full_match(fields[1], '[0-9]+')
           AND len(fields) = if(list_name = 'short', 1, 2) AS well_formed
FROM entries
"""

STATION_ID_SETS = f"""
WITH {LISTED_STATIONS_CTE},
a AS (SELECT station_id FROM listed),
b AS (SELECT station_id FROM station_checkpoints),
c AS (SELECT station_id FROM measurements),
a_xor_b AS ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
SELECT 'union' AS operation, * FROM (FROM a UNION FROM b UNION FROM c)
UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b INTERSECT FROM c)
UNION ALL SELECT 'difference', * FROM (FROM a EXCEPT FROM b EXCEPT FROM c)
UNION ALL SELECT 'symmetric_difference', *
FROM ((FROM a_xor_b EXCEPT FROM c) UNION (FROM c EXCEPT FROM a_xor_b))
"""

LATEST_READINGS = """
SELECT *, row_number() OVER (
    PARTITION BY station_id ORDER BY measure_date DESC, parameter NULLS LAST) AS recency
FROM measurements QUALIFY recency <= 5
"""

STATION_NAME_HISTORY = """
WITH names AS (
    SELECT station_id, measure_date, max(name) AS name
    FROM measurements WHERE name IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT * FROM names
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY station_id ORDER BY measure_date)
)
SELECT station_id, row_number() OVER w AS period_no, name, measure_date AS valid_from,
       lead(measure_date) OVER w AS valid_to, list(name) OVER w AS names_so_far,
       string_agg(name, ' > ') OVER w AS trail
FROM starts WINDOW w AS (PARTITION BY station_id ORDER BY measure_date)
"""

SETTINGS_MERGE = """
WITH selected AS (
    SELECT 'suffix' AS pattern, * FROM station_settings WHERE ends_with(name, '__parameters')
    UNION ALL SELECT 'prefix', * FROM station_settings WHERE starts_with(name, 'limits_')
    UNION ALL SELECT 'regex', * FROM station_settings WHERE regexp_matches(name, 'site|region')
),
stacks AS (
    SELECT station_id, pattern, count(*) AS layers,
           CASE WHEN count(list_value) = count(*) AND count(map_value) = 0 THEN 'list'
                WHEN count(map_value) = count(*) AND count(list_value) = 0 THEN 'map'
                ELSE 'invalid' END AS kind,
           flatten(list(list_value ORDER BY name)) AS items,
           flatten(list(map_value ORDER BY name)) AS pairs
    FROM selected GROUP BY station_id, pattern
),
settings AS (
    SELECT *, row_number() OVER w > 1 AND p.value IS DISTINCT FROM lag(p.value) OVER w AS changes,
           lead(place) OVER w IS NULL AS is_last
    FROM (SELECT station_id, pattern, unnest(pairs) AS p, generate_subscripts(pairs, 1) AS place
          FROM stacks)
    WHERE p.key IS NOT NULL WINDOW w AS (PARTITION BY station_id, pattern, p.key ORDER BY place)
),
maps AS (
    SELECT station_id, pattern, list(p ORDER BY p.key) FILTER (is_last) AS entries,
           count(*) FILTER (changes) AS changes
    FROM settings GROUP BY station_id, pattern
)
SELECT station_id, pattern, layers, kind, if(kind = 'list', items, NULL) AS merged_list,
       if(kind = 'map', coalesce(entries, []), NULL) AS merged_map,
       if(kind = 'map', coalesce(changes, 0), NULL) AS overrides
FROM stacks LEFT JOIN maps USING (station_id, pattern)
"""

STATION_HISTORY_READ = """
SELECT request, row_number() OVER (
           PARTITION BY request ORDER BY measure_date DESC, parameter NULLS LAST) AS row_no,
       * EXCLUDE (request)
FROM (SELECT 'history' AS request, * FROM measurements WHERE station_id = '4170'
      UNION ALL
      SELECT 'range', * FROM measurements
      WHERE station_id = (SELECT min(station_id) FROM measurements)
        AND measure_date >= '2024-03-25 12:00:00+00' AND measure_date < '2024-04-02 12:00:00+00')
"""

LOCALITY_LIMITS_MERGE = f"""
WITH {LATEST_LOCATIONS_CTE},
layers AS (
    SELECT country_id, locality, s.*
    FROM station_settings s LEFT JOIN locations ON station_id = id::VARCHAR
),
steps AS (
    SELECT country_id, locality, split_part(e.key, '.', 1) AS section,
           e.key[strpos(e.key, '.') + 1 :] AS setting, e.value, station_id, name AS layer, place
    FROM (SELECT *, unnest(map_value) AS e, generate_subscripts(map_value, 1) AS place
          FROM layers WHERE starts_with(name, 'limits_') AND list_value IS NULL)
    WHERE contains(e.key, '.')
    UNION ALL
    SELECT DISTINCT country_id, locality, 'all', setting, value, NULL, NULL, NULL
    FROM layers, (VALUES ('min', '0'), ('max', '1000')) initial(setting, value)
),
compared AS (
    SELECT *, row_number() OVER turns AS turn,
           turn > 1 AND value IS DISTINCT FROM lag(value) OVER turns AS changes
    FROM steps WINDOW turns AS (PARTITION BY country_id, locality, section, setting
                                ORDER BY station_id NULLS FIRST, layer, place)
)
SELECT country_id, locality, section, setting,
       rank() OVER (PARTITION BY country_id, locality ORDER BY section, setting) AS setting_no,
       last(value ORDER BY turn) AS value, last(station_id ORDER BY turn) AS station_id,
       last(layer ORDER BY turn) AS layer, count(*) FILTER (changes) AS overrides
FROM compared GROUP BY country_id, locality, section, setting
"""
