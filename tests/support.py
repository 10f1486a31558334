"""Test helpers for comparing results, building small tables and inspecting query plans."""

from __future__ import annotations

import math
import re
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cinetally.crosscheck import with_shared_views
from cinetally.sources import tables
from cinetally.storage.versioned import VersionedTable

SCHEMAS = {
    "ratings": tables.RATINGS_SCHEMA,
    "movies": tables.MOVIES_SCHEMA,
    "rating_lines": tables.RATING_LINES_SCHEMA,
    "movie_lines": tables.MOVIE_LINES_SCHEMA,
    "report_requests": tables.REPORT_REQUESTS_SCHEMA,
}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(schema, rows))


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    pq.write_table(_arrow_table(schema, rows), path)


def write_data_folder(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and the shared views, and return the rows."""
    return connect_duckdb(data_dir).sql(with_shared_views(sql)).fetchall()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    # Round floats and sort on them last so that floating-point noise does not affect row order.
    floats = [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=2e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _cast_times_to_string(table: pa.Table) -> pa.Table:
    # Windows and time zone shifts can produce dates outside Python's supported range (years 1 to 9999).
    columns = [
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(
        _cast_times_to_string(actual), collect_tuples(_cast_times_to_string(expected))
    )


def explain_plan(df: DataFrame) -> str:
    """Return the ``explain`` output without redirecting stdout, which is shared across threads."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def written_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture the query plan of each DataFrame written inside the ``with`` block, grouped by session."""
    plans = defaultdict(list)

    def wrap_write(original_write):
        def record_and_write(writer: DataFrameWriter, *args, **kwargs):
            plans[writer._spark].append(explain_plan(writer._df))
            return original_write(writer, *args, **kwargs)

        return record_and_write

    with ExitStack() as patches:
        for name in ("parquet", "text", "saveAsTable"):
            patches.enter_context(
                patch.object(
                    DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
                )
            )
        yield plans


@contextmanager
def shuffled_columns() -> Iterator[list[set[str]]]:
    """Capture the input column names of each shuffle in the Parquet writes inside the ``with`` block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs):
        plan = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", line))
            for line in re.findall(r"\) Exchange\nInput (.*)", plan)
        )
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


def assert_full_copies_are_not_shuffled(plans: Iterable[str]) -> None:
    """Assert that no scan of a versioned table's full snapshot feeds an exchange before reaching a join."""
    scan_count = 0
    for plan in plans:
        ancestors: dict[int, str] = {}
        for line in plan.splitlines():
            node = line.lstrip(" :+-")
            ancestors = {
                depth: parent
                for depth, parent in ancestors.items()
                if depth < len(line) - len(node)
            }
            if "FileScan" in node and ".cinetally_" in node:
                operators = [
                    parent
                    for parent in ancestors.values()
                    if "Join" in parent or "Exchange" in parent
                ]
                assert not operators or "Join" in operators[-1], plan
                scan_count += 1
            ancestors[len(line) - len(node)] = node
    assert scan_count


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stop_at_write(number: int, *, finished: bool = False) -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before the n-th versioned table write commits, or just after if ``finished``."""
    original_write = VersionedTable._write
    write_counter = count(1)

    def write_with_crash(table: VersionedTable, *args) -> None:
        write_number = next(write_counter)
        if write_number <= number:
            original_write(table, *args)
        if write_number == number and not finished:
            (max(Path(table.path).iterdir()) / "_SUCCESS").unlink()
        if write_number >= number:
            raise SimulatedCrash

    with patch.object(VersionedTable, "_write", write_with_crash):
        yield


@contextmanager
def losing_executor_data(spark: SparkSession) -> Iterator[None]:
    """Repeatedly drop all shuffle output and cached blocks, with exponential backoff so that jobs can finish."""
    spark_context = spark._jsc.sc()
    block_manager = spark_context.env().blockManager()
    stop_event = threading.Event()

    def drop_executor_data() -> None:
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_context.dagScheduler().workerRemoved(
                "worker", block_manager.blockManagerId().host(), "lost for the test"
            )
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                block_manager.master().removeRdd(rdd_id, False)
            delay_seconds *= 1.15

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
        assert thread.is_alive(), "the losses stopped early"
    finally:
        stop_event.set()
        thread.join()
