"""DuckDB reference queries for the expected results of the catalogue jobs."""

from smogmill.plans.sql import LATEST_LOCATIONS_CTE

LOCATION_UNIQUE_INDEX = """
SELECT crawl, attribute, key_value, count(*) AS records,
       CASE WHEN key_value IS NULL THEN 'missing' WHEN count(*) > 1 THEN 'duplicate'
            ELSE 'ok' END AS status,
       if(status = 'ok', max(entry_id), NULL) AS entry_id
FROM (SELECT crawl, entry_id, 'id' AS attribute, id::VARCHAR AS key_value FROM location_records
      UNION ALL SELECT crawl, entry_id, 'name', name FROM location_records)
GROUP BY crawl, attribute, key_value
"""

LOCATION_MERGE_CRAWLS = """
SELECT id, last_value(name IGNORE NULLS) OVER w AS name,
       last_value(locality IGNORE NULLS) OVER w AS locality,
       last_value(country_id IGNORE NULLS) OVER w AS country_id,
       last_value(coordinates.latitude IGNORE NULLS) OVER w AS latitude,
       last_value(coordinates.longitude IGNORE NULLS) OVER w AS longitude,
       last_value(tags IGNORE NULLS) OVER w AS tags, count(*) OVER w AS records, crawl AS last_crawl
FROM location_records WINDOW w AS (PARTITION BY id ORDER BY crawl, entry_id)
QUALIFY lead(id) OVER w IS NULL
"""

LOCATION_SNAPSHOT_DIFF = """
WITH snapshots AS (
    SELECT * FROM location_records
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY crawl, id)
),
a AS (SELECT * FROM snapshots WHERE crawl = (SELECT min(crawl) FROM snapshots)),
b AS (SELECT * FROM snapshots WHERE crawl = (SELECT max(crawl) FROM snapshots))
SELECT id, 'replace' AS op, field, old_value, new_value
FROM a JOIN b USING (id), LATERAL (VALUES
    ('name', a.name IS DISTINCT FROM b.name, a.name, b.name),
    ('locality', a.locality IS DISTINCT FROM b.locality, a.locality, b.locality),
    ('country_id', a.country_id IS DISTINCT FROM b.country_id,
     a.country_id::VARCHAR, b.country_id::VARCHAR),
    ('coordinates', a.coordinates IS DISTINCT FROM b.coordinates, NULL, NULL),
    ('sensors', a.sensors IS DISTINCT FROM b.sensors, NULL, NULL),
    ('tags', a.tags IS DISTINCT FROM b.tags, NULL, NULL),
    ('attributes', a.attributes IS DISTINCT FROM b.attributes, NULL, NULL)
) fields(field, differs, old_value, new_value)
WHERE differs
UNION ALL SELECT id, 'add', NULL, NULL, NULL FROM b ANTI JOIN a USING (id)
UNION ALL SELECT id, 'remove', NULL, NULL, NULL FROM a ANTI JOIN b USING (id)
"""

LOCATION_FLAGS_FLATTEN = """
SELECT entry_id, generate_subscripts(labels, 1) AS label_no, unnest(labels) AS label
FROM (SELECT entry_id, [x FOR x IN list_concat(tags, flatten([s.flags FOR s IN sensors]))
                        IF x NOT IN ('None', 'null')] AS labels
      FROM location_records)
"""

ATTRIBUTE_DICTIONARY = """
WITH pairs AS (
    SELECT entry_id, unnest(items) AS p, generate_subscripts(items, 1) AS place
    FROM (SELECT entry_id, list_concat(attributes, [{key: 'name', value: name}]) AS items
          FROM location_records)
),
keys AS (
    SELECT entry_id, arg_max(p, place) AS entry, min(place) AS first_place, count(*) AS uses
    FROM pairs WHERE p.key IS NOT NULL GROUP BY entry_id, p.key
)
SELECT entry_id, list(entry ORDER BY first_place) AS dictionary, sum(uses - 1)::INT AS overwritten
FROM keys GROUP BY entry_id
"""

_KEY_PREDICATES = {
    "equal": "p.key IN ('operator', 'power')",
    "starts_with": "starts_with(p.key, 'site_') OR starts_with(p.key, 'tmp_')",
    "ends_with": "ends_with(p.key, '_m')",
    "regex": "regexp_matches(p.key, '^cal[0-9]+_')",
}

ATTRIBUTE_KEY_FILTER = "UNION ALL".join(f"""
SELECT entry_id, '{mode}' AS mode, [p FOR p IN attributes IF {predicate}] AS kept,
       [p FOR p IN attributes IF NOT ({predicate})] AS remaining
FROM location_records WHERE attributes IS NOT NULL
""" for mode, predicate in _KEY_PREDICATES.items())

ATTRIBUTE_KEY_RENAME = """
WITH pairs AS (
    SELECT entry_id, unnest(attributes, recursive := true),
           generate_subscripts(attributes, 1) AS place
    FROM location_records
)
SELECT entry_id, mode, new_key, key AS old_key, value, count(*) OVER w AS sources
FROM pairs, LATERAL (VALUES
    ('equal', CASE key WHEN 'operator' THEN 'owner' WHEN 'power' THEN 'supply' ELSE key END),
    ('starts_with', CASE WHEN starts_with(key, 'site_h') THEN 'height'
                         WHEN starts_with(key, 'site_') THEN 'site' ELSE key END),
    ('ends_with', CASE WHEN ends_with(key, 'height_m') THEN 'height'
                       WHEN ends_with(key, '_m') THEN 'metres' ELSE key END),
    ('regex', if(regexp_matches(key, '^cal[0-9]+'), 'gain', key))
) renamed(mode, new_key)
WHERE key IS NOT NULL WINDOW w AS (PARTITION BY entry_id, mode, new_key)
QUALIFY place = max(place) OVER w
"""

FIRMWARE_VERSION_ORDER = """
SELECT *, row_number() OVER (ORDER BY
    [if(regexp_matches(run, '^[0-9]'), 'n' || lpad(run, 200, '0'), 't' || run)
     FOR run IN regexp_extract_all(firmware, '[0-9]+|[a-z]+|[^0-9a-z.]+')],
    entry_id, sensor_no) AS sort_no
FROM (SELECT entry_id, generate_subscripts(sensors, 1) AS sensor_no,
             unnest([s.firmware FOR s IN sensors]) AS firmware
      FROM location_records WHERE crawl = (SELECT max(crawl) FROM location_records))
WHERE firmware IS NOT NULL
"""

BACKFILL_MONTH_REQUESTS = f"""
WITH {LATEST_LOCATIONS_CTE},
days AS (
    SELECT id, sensor_no, s.parameter,
           unnest(generate_series(s.first_day, s.last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT id, unnest(sensors) AS s, generate_subscripts(sensors, 1) AS sensor_no
          FROM locations)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY sensor_no, min(day)) AS request_no,
       sensor_no, parameter, min(day) AS from_day, max(day) AS to_day
FROM days WHERE day >= DATE '2016-01-01' GROUP BY id, sensor_no, parameter, date_trunc('month', day)
"""
