"""Row numbers and running aggregates that never sort a whole table or group in one task.

Both split the ordered rows into blocks, process the blocks in parallel, and propagate one summary
row from each block to the blocks that follow it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from smogmill.session import materialize

RunningAggregate = tuple[Callable[[str], Column], Column]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add a global 1-based row number."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_block": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    blocks = materialize(partitioned.withColumns(id_columns))
    # Collect one row per partition to compute each partition's row number offset.
    partition_stats = (
        blocks.groupBy("_block").agg(F.min(output_col), count("*")).collect()
    )
    offsets, rows_before = {0: 0}, 0
    for block, first_id, row_count in sorted(partition_stats):
        offsets[block] = rows_before + 1 - first_id
        rows_before += row_count
    literals = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets) + 1)
    )
    offset = expr(f"array({literals})[_block]")
    return blocks.withColumn(output_col, col(output_col) + offset).drop("_block")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; the first row gets null.

    Each aggregate is a ``(function, column)`` pair whose function can combine its own partial
    results: ``F.sum``, ``F.min`` or ``F.max``. To get the previous row, take the maximum of a
    struct that starts with the ``order_by`` columns.

    ``order_by`` must have no ties. ``block`` must be non-decreasing in that order and must bound
    a group's row count per block. If omitted, blocks come from sampled range partitioning, which
    costs an extra shuffle but works for any distribution.
    """
    if block is None:
        partitioned = df.repartitionByRange(*keys, *order_by)
        blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    else:
        blocks = df.withColumn("_block", block)
    blocks = blocks.withColumns(
        {name: column for name, (_, column) in aggregates.items()}
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: function(name).over(window)
            for name, (function, _) in aggregates.items()
        }

    seed_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(function(name).alias(name) for name, (function, _) in aggregates.items())
        )
        .withColumns(aggregate_preceding(keys, ["_block"]))
        .dropna(how="all", subset=list(aggregates))
    )
    # A seed row has a null _own flag, so it sorts first in its block and initialises the aggregates.
    return (
        blocks.withColumn("_own", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_block"], ["_own", *order_by]))
        .filter("_own")
        .drop("_own", "_block")
    )
