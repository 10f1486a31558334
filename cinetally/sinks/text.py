"""Text report writers for directories of titles and single files of formatted lines.

Each row produces exactly one line: consecutive line breaks in a string are replaced with one space,
and null strings are written as empty strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, format_string, lit, regexp_replace

from cinetally.operators.sizes import fits_broadcast
from cinetally.sources.text import write_text_lines
from cinetally.storage import files

# Line formats of the published reports.
COMEDY_COUNT_TEMPLATE = "%d comedies were rated with 3 or more points."
ID_COUNT_TITLE_TEMPLATE = "(%d,(%d,%s))"
TITLE_MEAN_TEMPLATE = "(%s,%s)"


def format_report_lines(
    df: DataFrame, template: str, columns: Sequence[str]
) -> DataFrame:
    """Format each row as a ``line`` using a printf template. ``%s`` renders floats like 5.0 or 4.3333335."""
    dtypes = dict(df.dtypes)
    values = (
        _replace_line_breaks(name) if dtypes[name] == "string" else name
        for name in columns
    )
    return df.select(format_string(template, *values).alias("line"))


def _replace_line_breaks(column: str) -> Column:
    return regexp_replace(coalesce(column, lit("")), r"[\r\n]+", " ")


def check_path_available(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path for titles already exists."""
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists, and a folder of titles is never overwritten"
        )


def write_titles(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write one title per line to a new directory; fail if the path already exists.

    The directory is published atomically, so a failed write does not block a retry.
    With ``order_by``, the output is globally sorted when the part files are read in name order.
    """
    spark = df.sparkSession
    check_path_available(spark, path)
    if order_by:
        # Sort small results in a single partition to avoid range sampling and a shuffle.
        df = (
            df.coalesce(1).sortWithinPartitions(*order_by)
            if fits_broadcast(df)
            else df.orderBy(*order_by)
        )
    with files.ManagedFolder(spark, files.parent(spark, path), ".draft") as staging_dir:
        write_text_lines(
            df.select(_replace_line_breaks("title").alias("line")),
            f"{staging_dir}/titles",
        )
        files.move(spark, f"{staging_dir}/titles", path)


def write_count_report(
    count_df: DataFrame, path: str, template: str = COMEDY_COUNT_TEMPLATE
) -> None:
    """Write the single-row ``num_movies`` result as a sentence, overwriting any existing report."""
    _write_file_atomically(
        format_report_lines(count_df, template, ["num_movies"]).coalesce(1), path
    )


def write_tuple_report(
    df: DataFrame,
    path: str,
    template: str,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
) -> None:
    """Write a top-k result to a single file in rank order, overwriting any existing report.

    A single task writes the file, so use this only for bounded rankings; ``write_titles`` scales to any size.
    """
    _write_file_atomically(
        format_report_lines(
            df.coalesce(1).sortWithinPartitions(*order_by), template, columns
        ),
        path,
    )


def _write_file_atomically(lines: DataFrame, path: str) -> None:
    """Stage the file next to the target and rename it, so readers never see a partial report."""
    spark = lines.sparkSession
    with files.ManagedFolder(spark, files.parent(spark, path), ".draft") as staging_dir:
        lines.write.mode("append").text(staging_dir)
        (part_file,) = (
            name
            for name in files.list_names(spark, staging_dir)
            if name.startswith("part-")
        )
        files.move(spark, f"{staging_dir}/{part_file}", path, replace=True)
