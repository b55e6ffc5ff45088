"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from smogmill.llm.tables import SCHEMAS
from tests.support import create_arrow_table, create_df

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "x"),
    (904, "ÄÖ İ ΟΔΟΣ 漢字 😀 a\0b \N{NO-BREAK SPACE} e\N{COMBINING ACUTE ACCENT}."),
    (905, "a" * 3_000),
    (906, "a row that was delivered twice, " * 5),
    (906, "a row that was delivered twice, " * 5),
    (907, "one id"),
    (907, "two texts"),
    (None, "a text without an id"),
    (None, None),
    (-5, "a negative id"),
]

# Names that operators use for their intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "computed _computed key row found windows host paths redacted rank a.b".split()
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka mi to ren sul ba or en di lö Ve ß".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words with some punctuation, deterministically for a given seed."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0]
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with the given number of partitions."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with intermediate and output columns, each holding its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that column names are unique and :data:`CONFLICTING_COLUMN_NAMES` kept their values."""
    assert len(df.columns) == len({name.lower() for name in df.columns})
    rows = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)).collect()
    assert set(map(tuple, rows)) == {tuple(CONFLICTING_COLUMN_NAMES)}


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)


def plain_words(text: str | None) -> list[str]:
    """Tokenize ASCII-lowercased text into runs of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write each corpus table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(
            StructType.fromDDL(schema), rows_by_table.get(name, [])
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
