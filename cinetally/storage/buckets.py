"""Bucketed Parquet directories, which can be joined on their bucket columns without a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an external
table for the duration of the call. Dropping that table does not delete any files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinetally.storage import files


def write_bucketed(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    num_buckets: int,
    options: Mapping[str, str],
) -> None:
    """Write a new directory with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *columns)
        .write.bucketBy(num_buckets, *columns)
        .sortBy(*columns)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, path), **options
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by ``write_bucketed``. The bucket columns and count must match the write."""
    cols_sql = ", ".join(columns)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({cols_sql}) SORTED BY ({cols_sql}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cinetally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
