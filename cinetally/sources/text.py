"""I/O for the two ``::``-delimited text inputs. Each may be a single file or a directory of part files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from cinetally.session import run_concurrently
from cinetally.sources.tables import read_movie_lines, read_rating_lines
from cinetally.storage import scratch

RATINGS_FILE = "ratings.dat"
MOVIES_FILE = "movies.dat"

_ARCHIVE_READERS = {RATINGS_FILE: read_rating_lines, MOVIES_FILE: read_movie_lines}
_BYTE_ORDER_MARK = "\ufeff"
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text as one row per ``line``, including empty lines.

    The CSV reader is unsuitable because it would interpret quotes in titles as field quoting.
    """
    return spark.read.schema("line STRING").text(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column with no line breaks so that it round-trips through ``scan_text_lines``.

    Readers strip U+FEFF at the start of a file as a byte-order mark (BOM), so an extra BOM is prepended
    to any part file whose first line starts with that character.
    """
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    bom = when(
        is_first_row & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(bom, "line")).write.option("maxRecordsPerFile", 0).text(path)


def restore_input_folder(spark: SparkSession, data_dir: str, *file_names: str) -> str:
    """Restore archived raw lines, unchanged, to their original text files and return the directory.

    This lets jobs that expect text input run on a data directory. If no file names are given, both
    files are restored.
    """
    input_dir = scratch.new_folder(spark, "input").path

    def restore_file(name: str) -> None:
        write_text_lines(_ARCHIVE_READERS[name](spark, data_dir), f"{input_dir}/{name}")

    run_concurrently(
        spark, *(partial(restore_file, name) for name in file_names or _ARCHIVE_READERS)
    )
    return input_dir
