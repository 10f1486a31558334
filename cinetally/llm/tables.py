"""Read corpus tables from a data directory, where each is stored as ``<name>.parquet``.

``documents``: doc_id, text, lang, source, n_chars. ``labels``: doc_id, quality. ``benchmark``:
item_id, text. ``pages``: page_id, url, html. ``embeddings``: vec_id, embedding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
