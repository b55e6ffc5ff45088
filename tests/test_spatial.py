"""Tests for spatial analyses based on the distance between stations."""

from datetime import timedelta
from functools import partial

import pytest

from smogmill.operators.nearby_medians import middles_within
from smogmill.plans import spatial
from smogmill.plans.spatial import neighbours, sql
from smogmill.plans.sql import DAILY_VALUES_CTE
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    group_rows,
    fetch_sql_rows,
)

# The smallest datasets have too few stations for any to be neighbours.
pytestmark = pytest.mark.parametrize(
    "data_dir", ["odd_dir", "medium_dir"], indirect=True
)


@parametrize_queries(
    {
        spatial.colocated_site_groups: sql.COLOCATED_SITE_GROUPS,
        spatial.monthly_pollution_map: sql.MONTHLY_POLLUTION_MAP,
        spatial.neighbour_deviation: sql.NEIGHBOUR_DEVIATION,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_neighbour_deviation_is_unchanged_when_spark_splits_bounding_boxes(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        neighbours, "middles_within", partial(middles_within, most_rows=12)
    )
    assert_matches_sql(
        spark, data_dir, spatial.neighbour_deviation, sql.NEIGHBOUR_DEVIATION
    )


def test_smog_events_match_brute_force_connected_components(spark, data_dir):
    exceedances_sql = f"WITH {DAILY_VALUES_CTE} FROM day_values WHERE parameter = 'pm10' AND day_value > 15"
    neighbours_sql = f"WITH {sql.DISTANCES_CTE} FROM distances WHERE km <= 25"
    exceedances = {
        (row["day"], row["station_id"]): row["day_value"]
        for row in fetch_sql_rows(exceedances_sql, data_dir)
    }
    neighbours_by_id = group_rows(fetch_sql_rows(neighbours_sql, data_dir), "id")

    def get_adjacent_nodes(day, station_id):
        same_day_nodes = [
            (day, str(row["other_id"])) for row in neighbours_by_id[(int(station_id),)]
        ]
        return [
            node
            for node in [(day + timedelta(1), station_id), *same_day_nodes]
            if node in exceedances
        ]

    edges = [(src, dst) for src in exceedances for dst in get_adjacent_nodes(*src)]
    expected = [
        {
            "first_day": min(event)[0],
            "first_station": min(event)[1],
            "last_day": max(event)[0],
            "stations": len({station_id for _, station_id in event}),
            "station_days": len(event),
            "peak_value": max(map(exceedances.get, event)),
        }
        for event in brute_force.find_connected_components(exceedances, edges)
    ]
    assert_same_rows(spatial.regional_smog_events(spark, data_dir), expected)
