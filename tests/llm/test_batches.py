"""Tests for shared operator logic: batch slicing, text sanitizing and intermediate column names."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from smogmill.llm.batches import rebatch_by_key, with_computed_columns
from smogmill.llm.tables import sanitize_text
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def test_kernel_runs_once_on_bounded_slices_and_results_align_with_rows(spark):
    def compute_sizes(texts):
        lengths = [len(text) for text in texts.to_pylist()]
        return lengths, [sum(lengths)] * len(lengths)

    input_df = spark.range(0, 200, 1, 1).withColumn(
        "text", repeat(lit("x"), col("id").cast("int"))
    )
    input_df = with_conflicting_columns(input_df, "SIZE")
    result_df = with_computed_columns(
        input_df,
        compute_sizes,
        [sanitize_text()],
        "size bigint, seen bigint",
        slice_bytes=1_000,
    )
    valid_df = result_df.filter("size = id AND seen < 1200")
    assert valid_df.count() == 200
    assert get_physical_plan(valid_df).count(") ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(valid_df)
    assert_conflicting_columns_preserved(result_df)


def test_invalid_utf8_is_passed_to_kernels_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    input_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    result_df = with_computed_columns(
        input_df, lambda texts: [texts.to_pylist()], [sanitize_text()], "text string"
    )
    assert result_df.first().text == "a\N{REPLACEMENT CHARACTER}b"


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_no_key_spans_two_batches(size):
    keys = [1, 2, 2, 2, 2, 2, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys}).to_batches(size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert max(map(len, rebatched)) < 5 + size
