"""Set operations over any number of DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, lit

from smogmill.operators.rows import explode_variants

MAX_SETS = 63


def compare_sets(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per set ``operation`` and key in its result, using a single shuffle.

    ``difference`` is the first set minus the others. ``symmetric_difference`` contains the keys
    found in an odd number of sets.
    """
    if not 1 <= len(dfs) <= MAX_SETS:
        raise ValueError(f"give from 1 to {MAX_SETS} sets")
    tagged_dfs = (
        df.select(*keys, lit(1 << index).cast("bigint").alias("_sets"))
        for index, df in enumerate(dfs)
    )
    membership_count = bit_count("_sets")
    operations = {
        "union": {"_member": lit(True)},
        "intersect": {"_member": membership_count == len(dfs)},
        "difference": {"_member": col("_sets") == 1},
        "symmetric_difference": {"_member": membership_count % 2 == 1},
    }
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*keys)
        .agg(bit_or("_sets").alias("_sets"))
        .select(explode_variants("operation", operations), *keys)
        .filter("_member")
        .drop("_member")
    )
