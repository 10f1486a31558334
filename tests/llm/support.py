"""Shared test helpers: small corpus builders and pure Python reference implementations."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from cinetally.crosscheck import duckdb_sql
from tests.support import assert_rows_equal, frame, collect_tuples

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, TEXTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, plus one whose name needs quoting."""
    conflicting_names = (
        *names,
        "row",
        "id_key",
        "text_key",
        "count",
        "size",
        "_salt",
        "a.b c",
    )
    return df.withColumns({name: lit("extra") for name in conflicting_names})


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_LOWERCASE_TABLE)
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate a reproducible list of synthetic words that varies by seed."""
    rng = random.Random(seed)
    syllables = "the an re on ing er st ou ly ed tion ble ha wh nd".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str, *tables: str
) -> None:
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    actual = query(spark, data_dir)
    expected = connection.sql(duckdb_sql(query)).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, collect_tuples(expected))
