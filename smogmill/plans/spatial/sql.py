"""DuckDB reference queries for the spatial analyses, using all-pairs haversine distances."""

from smogmill.plans.sql import DAILY_VALUES_CTE, KEPT, MICROGRAM_UNITS

DISTANCES_CTE = """
positions AS (
    SELECT id, radians(coordinates.latitude) AS north, radians(coordinates.longitude) AS east
    FROM location_records
    WHERE abs(coordinates.latitude) <= 90 AND abs(coordinates.longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC) = 1
),
distances AS (
    SELECT p.id, q.id AS other_id, 2 * 6371 * asin(least(1, sqrt(
               sin((p.north - q.north) / 2) ^ 2
               + cos(p.north) * cos(q.north) * sin((p.east - q.east) / 2) ^ 2))) AS km
    FROM positions p JOIN positions q ON p.id <> q.id
)"""

NEIGHBOUR_DEVIATION = f"""
WITH {KEPT}, {DISTANCES_CTE},
days AS (
    SELECT station_id, day, avg(value) AS day_value
    FROM kept WHERE parameter = 'pm10' AND unit IN {MICROGRAM_UNITS} GROUP BY ALL
)
SELECT a.station_id, a.day, a.day_value, count(*) AS neighbours,
       median(b.day_value) AS neighbour_median, a.day_value / nullif(neighbour_median, 0) AS ratio
FROM distances JOIN days a ON a.station_id = id::VARCHAR
               JOIN days b ON b.station_id = other_id::VARCHAR AND b.day = a.day
WHERE km <= 10 GROUP BY a.station_id, a.day, a.day_value HAVING count(*) >= 2
"""

COLOCATED_SITE_GROUPS = f"""
WITH RECURSIVE {DISTANCES_CTE},
links AS MATERIALIZED (SELECT id, other_id FROM distances WHERE km <= 0.2),
reached(id, member) AS (
    SELECT id, id FROM location_records
    UNION SELECT reached.id, other_id FROM reached JOIN links ON links.id = member
)
SELECT id, min(member) AS site_id, count(*) AS site_size FROM reached GROUP BY id
"""

MONTHLY_POLLUTION_MAP = f"""
WITH {DAILY_VALUES_CTE}, {DISTANCES_CTE},
months AS (
    SELECT station_id, parameter, month, avg(day_value) AS mean FROM day_values GROUP BY ALL
),
grid_rows AS (
    SELECT *, radians((cell_y + 0.5e0) / 10) AS cell_north
    FROM positions, range(-900, 900) t(cell_y) WHERE abs(cell_north - north) < 0.005
),
reach AS (
    SELECT id, cell_y::INT AS cell_y, cell_x::INT AS cell_x, 2 * 6371 * asin(least(1, sqrt(
               sin((north - cell_north) / 2) ^ 2 + cos(north) * cos(cell_north)
               * sin((east - radians((cell_x + 0.5e0) / 10)) / 2) ^ 2))) AS km
    FROM grid_rows, range(-1800, 1800) t(cell_x) WHERE km <= 25
)
SELECT parameter, month, cell_y, cell_x, count(*) AS stations,
       sum(mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS estimate,
       min(km) AS nearest_km
FROM months JOIN reach ON station_id = id::VARCHAR GROUP BY ALL
"""
