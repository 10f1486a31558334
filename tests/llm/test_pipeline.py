from __future__ import annotations

import shutil

import pytest

import corpus_pipeline
from cinetally.llm.tables import read_table
from tests.llm.support import read_table_rows
from tests.support import write_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
JUNK, EMPTY, COPY, NEAR_COPY, LEAK, WITH_SECRET = range(10**9, 10**9 + 6)


@pytest.fixture(scope="module")
def planted_dir(spark, medium_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{medium_dir}/{table}.parquet", data_dir)
    rows = read_table_rows(
        medium_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            medium_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    clean_text = next(
        text
        for doc_id, text, *_ in rows
        if doc_id in high_quality_ids and len(text) > 2000
    )
    # The spam text and the password are synthetic test data.
    injected_texts = {
        JUNK: "BUY!! NOW!! " * 100,
        EMPTY: None,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} And the end.",
        LEAK: max(
            (text for (text,) in read_table_rows(medium_dir, "benchmark", "text")),
            key=len,
        ),
        WITH_SECRET: " ".join(reversed(clean_text.split())) + " password=hunter22",
    }
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    write_table(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, df, data_dir: stage_inputs.append(df.toArrow()) or stage(
            spark, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    output_rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert all(
        table.column_names == read_table(spark, planted_dir, "documents").columns
        for table in stage_inputs
    )
    ids = [set(table["doc_id"].to_pylist()) for table in stage_inputs]
    dropped_ids = [
        {doc_id for doc_id in before - after if doc_id >= JUNK}
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [{JUNK, EMPTY}, {COPY, NEAR_COPY}, {LEAK}, set()]
    assert ids[3] == ids[4] and len(ids[4]) > 0.7 * len(ids[0])

    redacted_by_id = {row["doc_id"]: row for row in stage_inputs[4].to_pylist()}
    assert redacted_by_id[WITH_SECRET]["text"].endswith("password=[REDACTED]")
    assert all(
        row.text == redacted_by_id[row.doc_id]["text"] and row.n_chars == len(row.text)
        for row in output_rows
    )
    assert sorted(row.epoch for row in output_rows if row.doc_id == WITH_SECRET) == [
        1,
        2,
        3,
    ]
    total_words = sum(len(row["text"].split()) for row in redacted_by_id.values())
    assert sum(len(row.text.split()) for row in output_rows) == pytest.approx(
        total_words, rel=0.001
    )


def test_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path / "labels.parquet", "doc_id BIGINT, quality INT", [])
    write_table(tmp_path / "benchmark.parquet", "item_id BIGINT, text STRING", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
