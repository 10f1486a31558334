"""Sorting, top-k and row numbering without moving a whole ranking into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id

from cinetally.storage.scratch import materialize

_TIE_BREAK_COLUMNS = ("movie_id", "title", "genres")


def rank_order(df: DataFrame, metric: str) -> list[Column | str]:
    """Return the sort keys: the metric descending, with ties broken by id, title and genres where present."""
    return [
        desc(metric),
        *(column for column in _TIE_BREAK_COLUMNS if column in df.columns),
    ]


def sort_by_metric(df: DataFrame, metric: str) -> DataFrame:
    """Sort all rows in rank order. NaN sorts first and null last."""
    return df.orderBy(*rank_order(df, metric))


def top_k(df: DataFrame, metric: str, k: int) -> DataFrame:
    """Return the first ``k`` rows in rank order. Each task keeps only its local top ``k``, avoiding a full sort."""
    return sort_by_metric(df, metric).limit(k)


def top_k_with_rank(df: DataFrame, metric: str, k: int) -> DataFrame:
    """Return ``top_k`` with the 1-based rank in a leading ``place`` column."""
    # The window covers only the remaining k rows, which are already in a single partition.
    rank = row_number().over(
        Window.partitionBy(spark_partition_id()).orderBy(*rank_order(df, metric))
    )
    return top_k(df, metric, k).coalesce(1).select(rank.alias("place"), "*")


def window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest ``k`` for which Spark limits each group to ``k`` rows per partition before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | Column,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``place``; ``k`` may be a per-group column.

    A large group is never shuffled whole into one task: where Spark does not push down a per-partition
    limit, the same limit is applied explicitly.
    """

    def limit_per_group(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= k)

    if isinstance(k, Column) or k > window_group_limit_threshold(df):
        df = limit_per_group(
            df.withColumn("_source", spark_partition_id()), *group_cols, "_source"
        ).drop("_source")
    return limit_per_group(df, *group_cols)


def top_movies_per_group(
    df: DataFrame, group_cols: Sequence[str], metric: str, k: int | Column
) -> DataFrame:
    """Apply ``top_k_per_group`` using the metric's rank order."""
    return top_k_per_group(df, group_cols, rank_order(df, metric), k)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add global running totals of integer ``values``. The ordering must have no ties.

    The running total of ``lit(1)`` gives row numbers. The rows are range-partitioned; each partition
    computes its own running totals and offsets them by the totals of the preceding partitions.
    """
    # Materialize, because the sampled range bounds must be the same for the subtotals and the rows.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    # Collects only one row per partition.
    subtotals = {row["_range"]: row for row in subtotals_df.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_partition_offset(name: str) -> Column:
        sums = (
            subtotals[index][name] if index in subtotals else 0
            for index in range(max(subtotals, default=0))
        )
        return expr(
            "array({})[_range]".format(
                ", ".join(f"{total}L" for total in accumulate(sums, initial=0))
            )
        )

    totals = {
        name: get_partition_offset(name) + F.sum(value).over(window)
        for name, value in values.items()
    }
    return partitioned.withColumns(totals).drop("_range")
