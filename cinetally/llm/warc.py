"""Archive pages as WARC records in seekable Zstandard bundles, with full scans and point lookups.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record ID
to its bundle, frame and offset within the frame. Records are compressed in groups, which gives a far
better ratio than per-record compression, while a lookup still reads only the footer and one frame.

Tasks write bundles directly to the folder, which can be on any file system PyArrow supports. The index
is also the manifest: Spark commits it, so an orphaned bundle from a failed task is never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from cinetally.llm.arrays import to_record_batch, iter_rows
from cinetally.llm.rows import ROW_KEY, row_key
from cinetally.llm.seekable import BundleReader, BundleWriter
from cinetally.llm.warc_records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    from_bytes,
    record_id,
    to_bytes,
)
from cinetally.operators.lookup import LookupTable
from cinetally.operators.sizes import task_count
from cinetally.storage.files import to_uri
from cinetally.storage.scratch import ScratchSpace

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Uncompressed frame size, compressed bundle size, compression level and minimum payload size to deduplicate."""

    frame_bytes: int = 512 * 1024
    bundle_bytes: int = 128 * 1024 * 1024
    level: int = 3
    min_revisit_bytes: int = 1000


def write_archive(
    pages: DataFrame,
    folder: str,
    packing: PackingConfig = PackingConfig(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``. An existing archive is never overwritten.

    The payload is the full HTML in UTF-8, or empty for null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID gets a response record and the others get revisit records.

    Duplicate rows are all written and share a record ID. A row with a null page ID is always a
    response. Spaces and control characters in a URL are percent-encoded, and a null or empty URL
    is read back as null. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        *row_key("page_id", "html"),
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchSpace() as scratch:
        records = _find_duplicate_payloads(
            payloads, packing.min_revisit_bytes, scratch
        ).join_to(payloads, ROW_KEY, "left")
        fields = records.selectExpr(
            "page_id",
            "url",
            "refers_to",
            "octet_length(payload)",
            "sha1(payload)",
            "nvl2(refers_to, NULL, payload)",
        )
        write_bundles = partial(
            _write_bundles, to_uri(spark, f"{folder}/bundles"), packing, date
        )
        fields.mapInArrow(
            write_bundles, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")


def _find_duplicate_payloads(
    payloads: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> LookupTable:
    """Map each row with a duplicate payload to its canonical page, ``refers_to``. Only digests are shuffled."""
    large_payloads = payloads.where(
        f"page_id IS NOT NULL AND octet_length(payload) >= {min_bytes}"
    )
    # WARC records conventionally use SHA-1, but it is open to collision attacks, so deduplicate on SHA-256.
    digests = scratch.store(
        large_payloads.selectExpr(
            *ROW_KEY, "page_id", "unhex(sha2(payload, 256)) AS digest"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("pages")
    )
    responses = LookupTable(
        groups.where("pages > 1").drop("pages"), scratch=scratch, extra_bytes="32"
    )
    duplicates = responses.join_to(digests, "digest").where("page_id < refers_to")
    return LookupTable(
        duplicates.select(*ROW_KEY, "refers_to").distinct(), scratch=scratch
    )


def _write_bundles(
    folder: str, packing: PackingConfig, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = iter_rows(batches)
    for first_row in rows:
        bundle, entries = BundleWriter(packing.frame_bytes, packing.level), []
        for page_id, url, refers_to, size, digest, payload in chain([first_row], rows):
            record_type = RESPONSE if refers_to is None else REVISIT
            record = WarcRecord(
                record_id(page_id, digest),
                page_id,
                url,
                record_type,
                refers_to,
                size,
                digest,
                payload,
            )
            entries.append(
                (record.record_id, page_id, bundle.add(to_bytes(record, date)))
            )
            if len(bundle.content) >= packing.bundle_bytes:
                break
        name = _publish_bundle(folder, bundle.finish())
        yield to_record_batch(
            [
                (identifier, page_id, name, *location)
                for identifier, page_id, location in entries
            ],
            _INDEX_SCHEMA,
        )


def _publish_bundle(folder: str, content: bytearray) -> str:
    """Write a bundle under a content-addressed name, so that task retries are idempotent."""
    file_system, path = FileSystem.from_uri(folder)
    name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    file_system.create_dir(path)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, f"{path}/{name}")
    return name


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset`` in the decompressed frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``WarcRecord`` columns. Tasks load one frame at a time; corrupt data raises an error."""
    bundle_names = read_index(spark, folder).select("bundle").distinct()
    scan = partial(_scan_bundles, to_uri(spark, f"{folder}/bundles"))
    return bundle_names.repartition(task_count(bundle_names)).mapInArrow(
        scan, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(lookup_keys: DataFrame, folder: str) -> DataFrame:
    """Look up records by ``record_id`` or ``page_id``. Only the frames that contain them are read, once each."""
    spark = lookup_keys.sparkSession
    join_key = "record_id" if "record_id" in lookup_keys.columns else "page_id"
    locations = (
        read_index(spark, folder)
        .join(lookup_keys.select(join_key).distinct(), join_key)
        .select("bundle", "frame", "offset")
    )
    sorted_locations = locations.repartition("bundle").sortWithinPartitions(
        locations.columns
    )
    return sorted_locations.mapInArrow(
        partial(_fetch_records, to_uri(spark, f"{folder}/bundles")),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _scan_bundles(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (name,) in iter_rows(batches):
        with _open(folder, name) as file:
            bundle = BundleReader(file)
            for frame in map(bundle.frame, range(bundle.frame_count)):
                records, offset = [], 0
                while offset < len(frame):
                    record, offset = from_bytes(frame, offset)
                    records.append(record)
                yield to_record_batch(records, _RECORD_SCHEMA)


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, bundle_rows in groupby(iter_rows(batches), itemgetter(0)):
        with _open(folder, name) as file:
            bundle = BundleReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = bundle.frame(frame_index)
                yield to_record_batch(
                    [from_bytes(frame, offset)[0] for *_, offset in frame_rows],
                    _RECORD_SCHEMA,
                )
