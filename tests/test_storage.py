"""Tests for versioned tables and the scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from cinetally.graph.communities import taste_communities
from cinetally.graph.scores import (
    debiased_movie_scores,
    movie_walk_scores,
    trust_weighted_means,
)
from cinetally.models.genres import infer_genre
from cinetally.session import temporary_settings
from cinetally.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
from cinetally.storage import scratch
from cinetally.storage.versioned import VersionedTable
from tests.support import assert_rows_equal, frame

SCHEMA = "id BIGINT, value STRING"


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for version, value in [(0, "a"), (1, "b"), (1, "again"), (0, "stale")]:
        table.append(frame(spark, SCHEMA, [(1, value)]), version)
    assert_rows_equal(table.read(), [(1, "a"), (1, "b")])
    assert_rows_equal(table.read(before=1), [(1, "a")])


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(frame(spark, SCHEMA, [(1, "old")]))
    table.replace(frame(spark, SCHEMA, [(1, "torn")]))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, "old")])
    table.replace(frame(spark, SCHEMA, [(1, "new")]), version=1)
    assert_rows_equal(table.read(), [(1, "new")])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=["id"], max_changes=2)
    expected = {}
    for changes in [
        {1: "a", 2: "b", 3: "c"},
        {1: "d", 2: None},
        {2: "e", 3: None},
        {4: "f", 1: None},
        {3: "g"},
    ]:
        table.upsert(frame(spark, SCHEMA, changes.items()), remove_if="value IS NULL")
        expected |= changes
        assert_rows_equal(table.read(), [row for row in expected.items() if row[1]])
        assert_rows_equal(
            table.read(matching=spark.range(2, 3)),
            [(2, expected[2])] if expected[2] else [],
        )
    version_dirs = sorted(tmp_path.iterdir())
    assert [path.name.split("-")[1] for path in version_dirs] == [
        "full",
        "change",
        "change",
        "full",
        "change",
    ]
    assert table.unused_folders() == [str(path) for path in version_dirs[:3]]


def test_with_stored_joins_latest_stored_row_per_key(spark, tmp_path):
    schema = "id BIGINT, value STRING"
    table = VersionedTable(spark, str(tmp_path), schema, ["id"])
    assert_rows_equal(
        table.with_stored(spark.range(1), "old").select("id", "old.value"), [(0, None)]
    )
    table.replace(frame(spark, schema, [(0, "kept"), (1, "first"), (2, "removed")]))
    table.upsert(frame(spark, schema, [(1, "second"), (3, "new")]))
    table.upsert(
        frame(spark, schema, [(1, "third"), (2, "gone")]), remove_if="value = 'gone'"
    )
    result_df = table.with_stored(spark.range(5), "old").select("id", "old.value")
    assert_rows_equal(
        result_df, [(0, "kept"), (1, "third"), (2, None), (3, "new"), (4, None)]
    )


@pytest.fixture
def shared_folder(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            yield tmp_path


def test_iteration_checkpoint_keeps_only_latest_state_and_preserves_unrelated_files(
    spark, shared_folder
):
    (shared_folder / "foreign").write_text("keep")
    checkpoint = scratch.IterationCheckpoint()
    df = checkpoint.advance(spark.range(3))
    df, metrics = checkpoint.advance_measured(
        df.selectExpr("id + 1 AS id"), "sum(id)", "count(*)"
    )
    assert_rows_equal(df, [(1,), (2,), (3,)])
    assert metrics == [6, 3]
    assert sorted(path.name[:15] for path in shared_folder.iterdir()) == [
        "cinetally-state",
        "foreign",
    ]


def make_session_without_shared_dir(master: str) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_root(make_session_without_shared_dir(master))


def test_local_mode_creates_and_reuses_one_temp_dir():
    session = make_session_without_shared_dir("local[2]")
    assert Path(scratch.shared_root(session)).is_dir()
    assert scratch.shared_root(session) == scratch.shared_root(session)
