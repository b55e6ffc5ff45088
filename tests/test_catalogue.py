"""Tests for merging, diffing and patching the location catalogue."""

import unicodedata
from functools import reduce

import pytest

from smogmill.errors import DataValidationError
from smogmill.operators.changes import apply_changes
from smogmill.plans import catalogue
from smogmill.plans.catalogue import sql
from smogmill.plans.catalogue.attributes import patch_locations
from smogmill.plans.catalogue.crawls import (
    index_catalogue,
    get_latest_crawl,
    get_latest_records,
    get_earliest_crawl,
    publish_change_set,
)
from smogmill.plans.catalogue.sensors import sort_sensors_by_firmware
from smogmill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    create_df,
    group_rows,
    fetch_sql_rows,
)


@parametrize_queries(
    {
        catalogue.attribute_dictionary: sql.ATTRIBUTE_DICTIONARY,
        catalogue.attribute_key_filter: sql.ATTRIBUTE_KEY_FILTER,
        catalogue.attribute_key_rename: sql.ATTRIBUTE_KEY_RENAME,
        catalogue.backfill_month_requests: sql.BACKFILL_MONTH_REQUESTS,
        catalogue.firmware_version_order: sql.FIRMWARE_VERSION_ORDER,
        catalogue.location_flags_flatten: sql.LOCATION_FLAGS_FLATTEN,
        catalogue.location_merge_crawls: sql.LOCATION_MERGE_CRAWLS,
        catalogue.location_snapshot_diff: sql.LOCATION_SNAPSHOT_DIFF,
        catalogue.location_unique_index: sql.LOCATION_UNIQUE_INDEX,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def get_tags_by_location(data_dir):
    records = fetch_sql_rows("FROM location_records ORDER BY crawl, entry_id", data_dir)
    latest_records = [rows[-1] for rows in group_rows(records, "id", "crawl").values()]
    by_location = group_rows(
        (row for row in latest_records if row["tags"] is not None), "id"
    )
    return {
        location: [row["tags"] for row in rows]
        for (location,), rows in by_location.items()
    }


def test_tag_set_operations_preserve_first_occurrence_order(spark, data_dir):
    def reduce_tags(tag_lists, operation):
        def combine(left, right):
            members = operation(set(left), set(right))
            return [tag for tag in dict.fromkeys(left + right) if tag in members]

        return reduce(combine, tag_lists)

    expected = [
        {
            "id": location,
            "lists": len(tag_lists),
            "tags_union": reduce_tags(tag_lists, set.union),
            "tags_intersect": reduce_tags(tag_lists, set.intersection),
            "tags_difference": reduce_tags(tag_lists, set.difference),
            "tags_symmetric": reduce_tags(tag_lists, set.symmetric_difference),
        }
        for location, tag_lists in get_tags_by_location(data_dir).items()
    ]
    assert_same_rows(catalogue.location_tag_sets(spark, data_dir), expected)


def test_merges_tag_lists_in_every_mode(spark, data_dir):
    merge_fns = {
        "replace": lambda old, new: new,
        "keep": lambda old, new: old,
        "append": lambda old, new: old + new,
        "prepend": lambda old, new: new + old,
        "append_rp": lambda old, new: [tag for tag in old if tag not in new] + new,
        "prepend_rp": lambda old, new: new + [tag for tag in old if tag not in new],
    }
    expected = [
        {"id": location, "mode": mode, "tags": reduce(merge_fn, tag_lists)}
        for location, tag_lists in get_tags_by_location(data_dir).items()
        for mode, merge_fn in merge_fns.items()
    ]
    assert_same_rows(catalogue.location_merge_tag_modes(spark, data_dir), expected)


def test_unicode_normalization_matches_standard_library(spark, data_dir):
    def normalize(text, form="NFC"):
        return text and unicodedata.normalize(form, text)

    localities = {
        row["locality"] for row in fetch_sql_rows("FROM wanted_localities", data_dir)
    }
    expected = []
    for row in fetch_sql_rows("FROM location_records", data_dir):
        forms = ("nfc", "nfd", "nfkc", "nfkd")
        names = {f"name_{form}": normalize(row["name"], form.upper()) for form in forms}
        is_match = normalize(row["locality"]) in set(map(normalize, localities))
        match_flags = {
            "wanted": is_match,
            "missed": is_match and row["locality"] not in localities,
        }
        expected.append({"entry_id": row["entry_id"]} | names | match_flags)
    assert_same_rows(catalogue.location_unicode_forms(spark, data_dir), expected)


def replay_patches(document, patches):
    """Apply the patches in order and return the status, failed patch ID and attributes."""
    for patch in patches:
        op, key, source, value = (
            patch[name] for name in ("op", "attr", "from_attr", "value")
        )
        if key is None:
            return "error", patch["patch_id"], None
        if op == "test":
            if (key, value) not in document.items():
                return "test_failed", patch["patch_id"], None
        elif op == "add" or (op == "replace" and key in document):
            document[key] = value
        elif op == "remove" and key in document:
            del document[key]
        elif op in ("copy", "move") and source in document:
            document[key] = document[source] if op == "copy" else document.pop(source)
        else:
            return "error", patch["patch_id"], None
    return (
        "ok",
        None,
        [{"key": key, "value": document[key]} for key in sorted(document)],
    )


@pytest.mark.parametrize("data_dir", ["odd_dir", "medium_dir"], indirect=True)
def test_patching_matches_sequential_replay(spark, data_dir):
    records = group_rows(
        fetch_sql_rows("FROM location_records ORDER BY entry_id", data_dir), "id"
    )
    patches = group_rows(
        fetch_sql_rows("FROM location_patches ORDER BY patch_id", data_dir),
        "location_id",
    )
    expected = []
    for location in records.keys() | patches.keys():
        pairs = records[location][-1]["attributes"] if records[location] else None
        valid_pairs = (pair for pair in pairs or [] if pair and pair["key"] is not None)
        result = replay_patches(
            {pair["key"]: pair["value"] for pair in valid_pairs}, patches[location]
        )
        columns = ("id", "status", "failed_patch_id", "attributes")
        expected.append(dict(zip(columns, (*location, *result))))
    assert {row["status"] for row in expected} == {"ok", "error", "test_failed"}
    assert_same_rows(catalogue.location_apply_patches(spark, data_dir), expected)


def test_published_change_set_rebuilds_latest_crawl_from_earliest(
    spark, warehouse, data_dir
):
    records_df = read_table(spark, data_dir, "location_records")
    changes = publish_change_set(records_df, warehouse.folder("changes"))
    rebuilt_df = apply_changes(
        get_latest_records(get_earliest_crawl(records_df)), changes, "id"
    )
    assert_same_rows(rebuilt_df, get_latest_records(get_latest_crawl(records_df)))


def test_strict_patching_raises_on_failed_test_operation(spark):
    patches_df = create_df(
        spark, "location_patches", [(1, 7, "test", "power", None, "solar")]
    )
    with pytest.raises(DataValidationError, match="test_failed"):
        patch_locations(
            create_df(spark, "location_records", []), patches_df, strict=True
        )


@pytest.mark.parametrize(
    "second_name, problem", [("a", "'duplicate'"), (None, "'missing'")]
)
def test_strict_index_raises_on_duplicate_or_missing_key(spark, second_name, problem):
    records_df = create_df(
        spark, "location_records", [(1, 1, 7, "a"), (2, 1, 8, second_name)]
    )
    with pytest.raises(DataValidationError, match=problem):
        index_catalogue(records_df, strict=True)


def test_sensor_inventory_matches_reference_merge(spark, data_dir):
    merge_fns = {
        "replace": lambda old, new: new,
        "keep": lambda old, new: old,
        "append": lambda old, new: old + new,
        "prepend": lambda old, new: new + old,
        "append_rp": lambda old, new: [item for item in old if item not in new] + new,
        "prepend_rp": lambda old, new: new + [item for item in old if item not in new],
    }
    versions = [
        record | (record["coordinates"] or {}) | sensor
        for record in fetch_sql_rows(
            "FROM location_records ORDER BY crawl, entry_id", data_dir
        )
        for sensor in record["sensors"] or []
        if sensor and sensor["parameter"] is not None
    ]

    def merge_columns(rows, columns, merge_fn):
        non_null = {
            col: [row[col] for row in rows if row.get(col) is not None]
            for col in columns
        }
        return {
            col: reduce(merge_fn, values or [None]) for col, values in non_null.items()
        }

    scalar_columns = ["firmware", "first_day", "last_day", "latitude", "longitude"]
    expected = [
        {"id": location, "parameter": parameter, "mode": mode, "versions": len(rows)}
        | merge_columns(rows, scalar_columns, merge_fns["replace"])
        | merge_columns(rows, ["flags", "tags"], merge_fn)
        for (location, parameter), rows in group_rows(
            versions, "id", "parameter"
        ).items()
        for mode, merge_fn in merge_fns.items()
    ]
    assert_same_rows(catalogue.sensor_inventory_merge(spark, data_dir), expected)


def test_descending_firmware_sort_is_stable(spark):
    sensors = [{"firmware": version} for version in ("1.9", "1.10", "1.9")]
    records_df = create_df(
        spark, "location_records", [{"entry_id": 1, "crawl": 1, "sensors": sensors}]
    )
    ranked_df = sort_sensors_by_firmware(records_df, newest_first=True).orderBy(
        "sort_no"
    )
    assert [row.sensor_no for row in ranked_df.collect()] == [2, 1, 3]
