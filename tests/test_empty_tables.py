"""Tests that every query handles empty input tables."""

import pytest
from pyspark.sql.types import StructType

from smogmill.registry import get_named_queries
from tests.result_columns import RESULT_COLUMNS


@pytest.mark.parametrize("name", get_named_queries())
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_dir, name):
    result_df = get_named_queries()[name](spark, empty_dir)
    assert result_df.collect() == []
    if name in RESULT_COLUMNS:
        expected_schema = StructType.fromDDL(RESULT_COLUMNS[name])
        assert result_df.schema.simpleString() == expected_schema.simpleString()
