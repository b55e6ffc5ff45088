"""Unicode normalization of names that look identical but use different code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set

from smogmill.functions.text import NORMAL_FORMS, normalize_unicode
from smogmill.sources.tables import read_table


def normalize_names(
    catalogue: DataFrame, localities: DataFrame, forms: Sequence[str] = NORMAL_FORMS
) -> DataFrame:
    """Normalize each record's name to the given Unicode forms and flag matching localities.

    ``wanted`` marks records whose locality is in ``localities`` after Unicode composition.
    ``missed`` marks the wanted records that discovery's exact comparison fails to match.
    """
    locality = col("locality")
    name_cols = {
        f"name_{form.lower()}": normalize_unicode(col("name"), form) for form in forms
    }
    locality_lookup = (
        localities.select(normalize_unicode(locality).alias("composed"), locality)
        .groupBy("composed")
        .agg(collect_set(locality).alias("spellings"))
    )
    has_match = col("spellings").isNotNull()
    return (
        catalogue.withColumns({**name_cols, "composed": normalize_unicode(locality)})
        .join(locality_lookup, "composed", "left")
        .select(
            "entry_id",
            *name_cols,
            has_match.alias("wanted"),
            (has_match & ~array_contains("spellings", locality)).alias("missed"),
        )
    )


def location_unicode_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that discovery misses because a locality's accents are encoded differently.

    Returns one row per catalogue record, with its name in all four Unicode normalization forms
    and the ``wanted`` and ``missed`` flags.
    """
    return normalize_names(
        read_table(spark, data_dir, "location_records"),
        read_table(spark, data_dir, "wanted_localities"),
    )
