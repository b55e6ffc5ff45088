"""Small input tables with nulls, duplicates, boundary values and one hot key.

All stations, readings and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path
from unicodedata import normalize

import pyarrow.parquet as pq

from smogmill.sources.schemas import TABLES
from smogmill.sources.tables import get_table_path
from tests.support import MICROGRAMS, create_arrow_table, at, parse_date

HOT_STATION_ID = "4170"
STATIONS = [HOT_STATION_ID, "9000", "10000", "77", "78", "79"]
NAMES = [
    "Żory",
    normalize("NFD", "Żory"),
    'a;"b"',
    "<b>&",
    "ﬁ①",
    "\U0001f3ed",
    "Ａ",
    "",
    None,
]
LOCALITIES = [
    "Kraków",
    normalize("NFD", "Kraków"),
    "KRAKÓW",
    " Kraków",
    "Żory",
    "Gdańsk",
    None,
]
PARAMETERS = [
    "pm25",
    "pm10",
    "o3",
    "no2",
    "so2",
    "co",
    "PM25",
    "pm10 ",
    "temperature",
    None,
]
UNITS = [MICROGRAMS, "μg/m³", "ug/m3", "mg/m³", "ppb", "ppm", "c", None]
VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -0.25,
    1000.0,
    1000.25,
    4500.0,
    2e9,
]
VALUE_TEXTS = [
    None,
    "",
    " 1.5\t",
    "1e3",
    "NaN",
    "-INF",
    "-0.0",
    "0",
    ".5",
    "12,5",
    "1f",
    "0x10",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T00:00:00Z",
    "2024-04-01T24:00:00Z",
    "2024-04-01",
    "never",
]
WATERMARKS = [
    "2024-04-01T00:00:00Z",
    "2024-04-01T12:00:00Z",
    "2030-01-01T00:00:00Z",
    *INVALID_TIMESTAMPS,
]
DURATIONS = [
    "1h",
    "59mins 60secs",
    "2d -2d -12s",
    "1mo\t1y",
    "5ms",
    "0",
    " ",
    "1.5h",
    "1hs",
    None,
]
KEYS = [
    "operator",
    "power",
    "site_h",
    "site_height_m",
    "siteX",
    "tmp_m",
    "cal12_a",
    "name",
    None,
]
TAGS = ["a", "b", "c", "A", "None", "null", "", None]
FIRMWARE = [
    "1.9",
    "1.09",
    "1.10",
    "1.10-0",
    "1..9",
    "v2",
    "1.9B",
    "",
    "1" + "0" * 30,
    None,
]

Table = list[dict | tuple]


def write_tables(output_dir: Path, rows_by_table: dict[str, Table]) -> str:
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            get_table_path(output_dir, name),
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, Table]:
    """Generate rows for every input table, keyed by table name."""
    sampler = EdgeCaseSampler(seed)
    return {
        "measurements": _generate_measurements(sampler),
        "daily_averages": _generate_daily_averages(sampler),
        "feed_records": _generate_feed_records(sampler),
        "feed_pages": _generate_feed_pages(sampler),
        "location_records": _generate_location_records(sampler),
        "location_patches": _generate_location_patches(sampler),
        "station_lines": _generate_station_lines(),
        "station_checkpoints": list(zip([*STATIONS[:5], "retired"], WATERMARKS)),
        "checkpoint_files": _generate_checkpoint_files(sampler),
        "station_settings": _generate_station_settings(sampler),
        "wanted_localities": [("Kraków",), ("Żory",), (normalize("NFD", "Żory"),)],
    }


class EdgeCaseSampler(random.Random):
    """Seeded random generator that mixes typical values with edge cases."""

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.04
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def some(self, items: list, max_size: int = 5) -> list | None:
        return self.mostly(
            self.choices(items, k=self.randint(0, max_size)), [None], 0.15
        )

    def pairs(self) -> list | None:
        entries = [
            {"key": key, "value": value} for key in KEYS for value in ("1", "2", None)
        ]
        return self.some([*entries, None], 7)

    def level(self, parameter: str | None) -> float:
        """Sample a value near the air quality limit, in steps of 0.25 so sums are exact in any order."""
        return self.randint(20, 100) / 4 + (85 if parameter == "o3" else 0)


def _generate_measurements(sampler: EdgeCaseSampler) -> Table:
    rows = []
    for station in STATIONS:
        interval = (
            timedelta(minutes=20, milliseconds=1)
            if station == HOT_STATION_ID
            else timedelta(hours=1)
        )
        for parameter in [*PARAMETERS[:3], *sampler.sample(PARAMETERS[3:], 2)]:
            event_time = at("2024-03-28 20:00")
            value = 0.0
            repeats_left = 0
            while event_time < at("2024-04-02 03:00"):
                repeats_left = max(
                    repeats_left - 1, sampler.mostly(0, [4, 5, 6, 55], 0.01)
                )
                value = value if repeats_left else sampler.level(parameter)
                name = sampler.mostly(
                    "Old" if event_time.day == 30 else "New", NAMES, 0.004
                )
                unit = sampler.mostly(MICROGRAMS, UNITS)
                rows.append(
                    (
                        station,
                        name,
                        sampler.mostly(value, VALUES),
                        unit,
                        parameter,
                        event_time,
                    )
                )
                event_time += interval * sampler.mostly(1, [0.5, 2, 7, 8, 30], 0.02)
    return rows


def _generate_daily_averages(sampler: EdgeCaseSampler) -> Table:
    values = {}
    for station in STATIONS:
        for parameter in [*PARAMETERS[:2], sampler.choice(PARAMETERS[2:])]:
            for days_ago in range(
                500 if station in STATIONS[:2] else sampler.randint(40, 120)
            ):
                day = parse_date("2024-03-30") - timedelta(days=days_ago)
                for name in sampler.mostly(
                    ["New"], [[], sampler.sample(NAMES, 2)], 0.08
                ):
                    key = (
                        station,
                        name,
                        day,
                        sampler.mostly(MICROGRAMS, UNITS),
                        parameter,
                    )
                    values[key] = sampler.mostly(sampler.level(parameter), VALUES)
    values[("no parameter", None, parse_date("2024-03-30"), None, None)] = 1.0
    return [(*key[:3], value, *key[3:]) for key, value in values.items()]


def _generate_payload(
    sampler: EdgeCaseSampler, parameter: str | None, event_time
) -> dict:
    naive_iso = event_time.strftime("%Y-%m-%dT%H:%M:%S")
    offset_iso = event_time.astimezone(
        timezone(timedelta(hours=-5, minutes=-30))
    ).isoformat()
    timestamp_variants = [
        naive_iso,
        offset_iso,
        f"{naive_iso}.000Z",
        f"{naive_iso}.5",
        "2000-01-01T00:00:00Z",
    ]
    utc = sampler.mostly(f"{naive_iso}Z", timestamp_variants + INVALID_TIMESTAMPS, 0.1)
    start = sampler.mostly({"utc": utc}, [None])
    period = {"duration": sampler.choice(DURATIONS), "datetime_from": start}
    parameter_struct = {
        "name": sampler.mostly(parameter, PARAMETERS),
        "units": sampler.mostly(MICROGRAMS, UNITS),
    }
    return {
        "value": sampler.mostly(str(sampler.level(parameter)), VALUE_TEXTS, 0.08),
        "parameter": sampler.mostly(parameter_struct, [None], 0.02),
        "period": sampler.mostly(period, [None], 0.02),
    }


def _generate_feed_records(sampler: EdgeCaseSampler) -> Table:
    messages = []
    for hour in range(40):
        event_time = at("2024-03-31 18:00") + timedelta(hours=hour)
        for station in [
            HOT_STATION_ID,
            HOT_STATION_ID,
            *sampler.sample([*STATIONS[1:], "unlisted"], 3),
        ]:
            for parameter in PARAMETERS[:3]:
                delay_minutes = sampler.mostly(
                    60, [-120, 210, 420, 421, 1440, 1441, 5000], 0.15
                )
                fetched_at = event_time + timedelta(minutes=delay_minutes)
                envelope = {"station_id": station, "fetched_at": fetched_at}
                messages.append(
                    envelope | _generate_payload(sampler, parameter, event_time)
                )
    messages.sort(key=lambda record: record["fetched_at"])
    records = [
        {"record_id": 3 * index, **record} for index, record in enumerate(messages)
    ]
    return [
        copy for record in records for copy in [record] * sampler.mostly(1, [2, 2, 30])
    ]


def _generate_feed_pages(sampler: EdgeCaseSampler) -> Table:
    def generate_element() -> object:
        event_time = at("2015-12-31 22:00") + timedelta(hours=sampler.randrange(12))
        record = _generate_payload(sampler, sampler.choice(PARAMETERS[:2]), event_time)
        record["value"] = sampler.mostly(
            sampler.level(None), [record["value"], 7, True, [1]], 0.3
        )
        record["flags"] = sampler.mostly(sampler.some([*TAGS, 1]), ["flag", {"a": "b"}])
        record["parameter"] = sampler.mostly(record["parameter"], ["pm25", {}, []])
        return sampler.mostly(record, [None, 5, json.dumps(record), []])

    edge_case_bodies = [
        None,
        "",
        "[]",
        " [ ] ",
        '[{"value": 1}',
        "[1] [2]",
        "<html>",
        '{"error": []}',
    ]
    rows = []
    for station, run in [
        *((HOT_STATION_ID, run) for run in range(2, 9)),
        *((station_id, 1) for station_id in STATIONS),
    ]:
        for page in sorted(
            sampler.choices([1, 2, 3, 4, 49, 50, 51, 52], k=sampler.randint(1, 7))
        ):
            body = json.dumps(
                [generate_element() for _ in range(8)], indent=sampler.choice([None, 1])
            )
            body = sampler.mostly(body, edge_case_bodies, 0.2)
            rows.append((len(rows), station, run, page, at("2024-04-01"), body))
    return rows


def _generate_location_records(sampler: EdgeCaseSampler) -> Table:
    def generate_sensor() -> dict | None:
        days = [
            None,
            parse_date("2015-11-20"),
            parse_date("2016-01-01"),
            parse_date("2016-02-29"),
            parse_date("2016-05-31"),
        ]
        fields = {
            "parameter": sampler.choice(PARAMETERS),
            "firmware": sampler.choice(FIRMWARE),
            "first_day": sampler.choice(days),
            "last_day": sampler.choice(days),
            "flags": sampler.some(TAGS),
        }
        return sampler.mostly(fields, [None], 0.1)

    def generate_coordinates(location_id: int) -> dict | None:
        if str(location_id) in STATIONS:
            point = (50 + sampler.choice([0, 0, 0.05, 0.1]), 19.0)
        else:
            near_antimeridian = (
                sampler.randrange(4) / 1000,
                sampler.choice([-180.0, 179.999]),
            )
            near_pole = (
                sampler.choice([90.0, 89.999]),
                float(sampler.randrange(-180, 180)),
            )
            along_meridian = (10 + sampler.randrange(20) * 0.0015, 10.0)
            point = sampler.choice(
                [near_antimeridian, near_pole, along_meridian, along_meridian]
            )
        point = sampler.mostly(
            point, [(None, 19.0), (91.0, 0.0), (50.0, math.nan)], 0.1
        )
        return sampler.mostly(dict(zip(("latitude", "longitude"), point)), [None])

    crawl_locations = [
        (crawl, int(location_id))
        for crawl in (1, 2, 5)
        for location_id in [
            *STATIONS,
            *[HOT_STATION_ID] * 20,
            *sampler.choices(range(40), k=35),
        ]
    ]
    # Shuffle so that entry IDs are independent of crawl order.
    sampler.shuffle(crawl_locations)
    return [
        {
            "entry_id": entry_id,
            "crawl": crawl,
            "id": location_id,
            "name": sampler.mostly(f"Site {location_id}", NAMES, 0.5),
            "locality": sampler.choice(LOCALITIES),
            "country_id": sampler.mostly(77, [None, 49], 0.3),
            "coordinates": generate_coordinates(location_id),
            "sensors": sampler.some([generate_sensor() for _ in range(3)], 3),
            "tags": sampler.some(TAGS),
            "attributes": sampler.pairs(),
        }
        for entry_id, (crawl, location_id) in enumerate(crawl_locations)
    ]


def _generate_location_patches(sampler: EdgeCaseSampler) -> Table:
    operations = ["add", "add", "remove", "replace", "copy", "move", "test"]
    values = ["1", None]
    patches = [
        (
            location_id,
            sampler.mostly(op, ["ADD", None]),
            *sampler.choices(KEYS, k=2),
            sampler.choice(values),
        )
        for location_id in range(45)
        for op in sampler.choices(operations, k=sampler.randrange(4))
    ]
    sampler.shuffle(patches)
    patches.append((int(HOT_STATION_ID), "add", "k0", None, "passed along"))
    patches += [
        (
            int(HOT_STATION_ID),
            sampler.choice(["copy", "move"]),
            f"k{(step + 1) % 7}",
            f"k{step % 7}",
            None,
        )
        for step in range(40)
    ]
    patches.append((int(HOT_STATION_ID), "move", "k5", "k5", None))
    patches.append((int(HOT_STATION_ID), "test", "k5", None, "passed along"))
    return [(patch_id, *patch) for patch_id, patch in enumerate(patches, start=-5)]


def _generate_station_lines() -> Table:
    main_lines = [
        *(
            "# stations",
            "",
            " \t\r",
            "  # indented",
            "\ufeff1;Marked",
            "\ufeff",
            ";",
            "5;a;b",
        ),
        *(
            f"{HOT_STATION_ID};Mast\r",
            " 9000;Padded ",
            "9000;Second",
            "10000",
            "77;",
            "78 ;Spaced",
            "79;New",
        ),
        *(
            '2;"a;""b"""',
            '3; "open',
            '4;"closed" late',
            '6;in"side\t',
            '"";  ',
            '7;"a"\r\n',
        ),
    ]
    short_lines = [
        "#79",
        HOT_STATION_ID,
        f"{HOT_STATION_ID}\r",
        " 77 ",
        "78;name",
        "",
        "unknown",
    ]
    lines = [("main", line) for line in main_lines] + [
        ("short", line) for line in short_lines
    ]
    return [
        (line_id, *line) for line_id, line in enumerate([*lines, ("other", "8;Other")])
    ]


def _generate_checkpoint_files(sampler: EdgeCaseSampler) -> Table:
    def generate_body() -> str:
        entries = (
            (sampler.choice(STATIONS), sampler.choice([*WATERMARKS, 5, [], {}]))
            for _ in range(6)
        )
        return (
            "{"
            + ", ".join(
                f'"{station}": {json.dumps(watermark)}'
                for station, watermark in entries
            )
            + "}"
        )

    edge_case_bodies = [
        None,
        "",
        "{}",
        "null",
        f"[{generate_body()}]",
        generate_body()[:-1],
        generate_body() + "}",
    ]
    bodies = edge_case_bodies + [generate_body() for _ in range(12)]
    return [(file_id, at("2024-04-01"), text) for file_id, text in enumerate(bodies)]


def _generate_station_settings(sampler: EdgeCaseSampler) -> Table:
    names = [
        "site__parameters",
        "a__parameters",
        "limits_a",
        "limits_Z",
        "limits_site",
        "limitsX",
    ]
    setting_keys = [
        (str(station), name)
        for station in range(20)
        for name in sampler.sample(names, 4)
    ]
    rows = [
        (HOT_STATION_ID, f"limits_{index}", None, sampler.pairs() or [])
        for index in range(40)
    ]
    for station, name in setting_keys:
        as_list = (sampler.some(TAGS), None)
        as_map = (None, sampler.pairs())
        default = as_list if name.endswith("parameters") else as_map
        rows.append(
            (station, name, *sampler.mostly(default, [as_list, as_map, ([], [])], 0.1))
        )
    return rows
