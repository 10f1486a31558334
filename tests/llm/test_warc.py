from __future__ import annotations

import hashlib
import io
import shutil

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from cinetally.llm import queries
from cinetally.llm.seekable import BundleReader
from cinetally.llm.warc import (
    PackingConfig,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from cinetally.session import temporary_settings
from tests.llm.support import (
    assert_query_matches_sql,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    frame,
    collect_tuples,
    write_table,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://a.example/x y\r\nWARC-Type: forged",
        "a\r\n\r\nWARC/1.1\r\n\r\n\x00\U0001f600",
    ),
    *((page_id, "http://a.example/large", LARGE) for page_id in (-4, 9, 5)),
    *((page_id, "http://a.example/small", SMALL) for page_id in (6, 7)),
    (8, "http://a.example/long", " ".join(generate_words(0, 400_000))),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    rows = [
        (page_id, f"http://a.example/{page_id}", " ".join(generate_words(page_id, 200)))
        for page_id in range(120)
    ]
    write_archive(
        frame(spark, PAGES_SCHEMA, rows),
        str(archive_dir),
        PackingConfig(frame_bytes=5000, bundle_bytes=20_000),
    )
    return archive_dir, rows


def test_warc_round_trip_matches_sql(spark, medium_dir, tmp_path):
    sample = [
        (100 + i, url, html)
        for i, (url, html) in enumerate(
            read_table_rows(medium_dir, "pages", "url", "html")
        )
    ]
    write_table(tmp_path / "pages.parquet", PAGES_SCHEMA, EDGE_CASE_PAGES + sample)
    assert_query_matches_sql(spark, queries.warc_round_trip, str(tmp_path), "pages")


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[5], (None, None, LARGE)]
    with temporary_settings(spark, NO_BROADCAST):
        write_archive(
            with_conflicting_columns(
                frame(spark, PAGES_SCHEMA, rows), "payload", "refers_to"
            ),
            str(tmp_path),
        )
    records = read_archive(spark, str(tmp_path))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        stored_fields = (
            ("revisit", 9, None) if page_id in (-4, 5) else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *stored_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows_equal(records.select(*columns), expected)
    expected_urls = [
        (None,),
        (None,),
        ("http://a.example/x%20y%0D%0AWARC-Type:%20forged",),
    ]
    assert_rows_equal(
        records.filter("page_id BETWEEN 1 AND 3").select("url"), expected_urls
    )


def test_bundles_are_valid_zstd_and_index_offsets_locate_records(spark, archive):
    archive_dir, rows = archive
    index = read_index(spark, str(archive_dir)).collect()
    assert (
        1
        < len({row.bundle for row in index})
        < len({(row.bundle, row.frame) for row in index})
        < len(rows)
    )
    for row in index:
        content = (archive_dir / "bundles" / row.bundle).read_bytes()
        bundle = BundleReader(io.BytesIO(content))
        header = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{row.record_id}>"
        assert bundle.frame(row.frame).startswith(header.encode(), row.offset)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(map(bundle.frame, range(bundle.frame_count)))


def test_fetch_records_reads_only_required_frames(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive[0], tmp_path / "damaged")
    rows = archive[1]
    # Corrupt the first frame of every bundle so that reading it fails.
    for path in (archive_dir / "bundles").iterdir():
        content = path.read_bytes()
        path.write_bytes(content[:100] + bytes(20) + content[120:])
    requested = read_index(spark, str(archive_dir)).filter(
        "frame > 0 AND page_id % 3 = 0"
    )
    expected = [
        (page_id, rows[page_id][2].encode())
        for (page_id,) in collect_tuples(requested.select("page_id"))
    ]
    for key in ("record_id", "page_id"):
        assert_rows_equal(
            fetch_records(requested.select(key), str(archive_dir)).select(
                "page_id", "payload"
            ),
            expected,
        )
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(archive_dir)).collect()


def test_archive_ignores_unindexed_bundles_and_rejects_overwrite(
    spark, archive, tmp_path
):
    archive_dir = shutil.copytree(archive[0], tmp_path / "copy")
    rows = archive[1]
    shutil.copy(
        next((archive_dir / "bundles").iterdir()),
        archive_dir / "bundles" / "left-behind.warc.zst",
    )
    with pytest.raises(AnalysisException):
        write_archive(frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1]), str(archive_dir))
    assert read_archive(spark, str(archive_dir)).count() == len(rows)


def test_empty_input(spark, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
