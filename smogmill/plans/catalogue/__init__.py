"""Jobs that clean, merge, diff and patch the location catalogue."""

from smogmill.plans.catalogue.attributes import (
    attribute_dictionary,
    attribute_key_filter,
    attribute_key_rename,
    location_apply_patches,
)
from smogmill.plans.catalogue.crawls import (
    location_merge_crawls,
    location_snapshot_diff,
    location_unique_index,
)
from smogmill.plans.catalogue.sensors import (
    backfill_month_requests,
    firmware_version_order,
    sensor_inventory_merge,
)
from smogmill.plans.catalogue.spelling import location_unicode_forms
from smogmill.plans.catalogue.tags import (
    location_flags_flatten,
    location_merge_tag_modes,
    location_tag_sets,
)

__all__ = [
    "attribute_dictionary",
    "attribute_key_filter",
    "attribute_key_rename",
    "backfill_month_requests",
    "firmware_version_order",
    "location_apply_patches",
    "location_flags_flatten",
    "location_merge_crawls",
    "location_merge_tag_modes",
    "location_snapshot_diff",
    "location_tag_sets",
    "location_unicode_forms",
    "location_unique_index",
    "sensor_inventory_merge",
]
