"""Test helpers for building inputs, querying DuckDB and comparing results ignoring row order."""

from __future__ import annotations

import contextlib
import datetime
import io
import json
import math
import os
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smogmill.registry import Query
from smogmill.sources.schemas import TABLES
from smogmill.sources.tables import get_table_path
from smogmill.sources.warehouse import Warehouse

Rows = DataFrame | pa.Table | list[dict]

UTC = datetime.timezone.utc
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=UTC)
MICROGRAMS = "µg/m³"


def at(text: str) -> datetime.datetime:
    """The UTC instant written as ``2024-04-08 10:00``."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_date(text: str) -> datetime.date:
    """Parse an ISO date such as ``2024-04-08``."""
    return datetime.date.fromisoformat(text)


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dictionaries, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is an input table name or a DDL string."""
    struct_type = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct_type, rows), struct_type)


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate the expression for each value, supplied as column ``x``."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row["result"] for row in as_dicts(df.select(expression.alias("result")))]


def read_saved_watermarks(warehouse: Warehouse) -> dict[str, str]:
    """Read the watermarks directly from the latest checkpoint's JSON files."""
    files = Path(warehouse.checkpoint.latest()).glob("part-*")
    return dict(
        entry for file in files for entry in json.loads(file.read_text()).items()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = get_table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            # Parquet min/max stats exclude NaN; relying on them would let NaN pass a range filter.
            scan = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    spark: SparkSession, data_dir: str, query: Query, sql: str
) -> None:
    """Assert that a Spark query returns the same rows as its reference SQL."""
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def parametrize_queries(sql_by_query: dict[Query, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each ``query`` and its reference ``sql``."""
    names = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize("query, sql", sql_by_query.items(), ids=names)


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    """Return :func:`run_sql` results as dictionaries, for brute-force reference implementations."""
    return as_dicts(run_sql(sql, data_dir))


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the key columns, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def as_dicts(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries, with timestamps in UTC regardless of the system time zone."""
    if isinstance(rows, list):
        return rows
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    names = table.column_names
    return [dict(zip(names, row)) for row in zip(*map(_values, table.columns))]


def as_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples, with nulls first."""
    projected = (tuple(row[name] for name in columns) for row in as_dicts(rows))
    return sorted(
        projected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 2e-7) -> None:
    """Assert equal columns and rows, ignoring row order; floats may differ within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(as_dicts(rows), key=_row_order) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right, tolerance), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    micros = column.cast(pa.timestamp("us")).cast(pa.int64()).to_pylist()
    return [
        None if n is None else EPOCH + datetime.timedelta(microseconds=n)
        for n in micros
    ]


def _row_order(row: dict) -> tuple:
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in row.values()
    ]
    floats = [value for value in row.values() if isinstance(value, float)]
    return non_float_key, [
        (True, 0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            [*left.values()], [*right.values()], tolerance
        )
    if left == right:
        return True
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
    return False
