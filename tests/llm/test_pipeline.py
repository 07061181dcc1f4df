"""Tests for each corpus pipeline stage, using synthetic documents with injected corruption, duplicates and PII."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_corrupted_text,
    n_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokens import WORD_LEVEL, reference_token_ids
from tillhouse.llm.queries import SURROGATE_KEY_SETTING
from tillhouse.llm.stage_store import StageStore
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import materialize

EMAIL_ADDRESS = "someone.42@mail.example.com"
CLEAN_ROWS = [(n, generate_prose(n), "abc"[n % 3]) for n in range(80)]
CORRUPTED_ROWS = [(n, generate_corrupted_text(n), "a") for n in range(100, 140)]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[7][1], "b"),
    (201, generate_prose(201, 3000), "c"),
    (202, generate_prose(201, 3000) + " End.", "c"),
]
DUPLICATE_ROWS += [(203, f"{generate_prose(203)} Write to {EMAIL_ADDRESS} soon.", "a")]


def write_tables(spark, corpus_dir, rows: list[tuple]) -> str:
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _, _ in rows if doc_id in range(130)
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_dataframe(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    corpus_dir = write_tables(
        spark, tmp_path, CLEAN_ROWS + CORRUPTED_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, anonymised, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(CLEAN_ROWS + DUPLICATE_ROWS) <= count_ids(
        filtered
    ) and not count_ids(CORRUPTED_ROWS) & count_ids(filtered)
    assert count_ids(CLEAN_ROWS) <= count_ids(deduplicated) and [
        count_ids(deduplicated)[n] for n in (200, 201, 202, 906)
    ] == [0, 1, 0, 1]
    assert count_ids(anonymised) == count_ids(deduplicated) and [
        row.doc_id for row in anonymised if row not in deduplicated
    ] == [203]
    assert not any(EMAIL_ADDRESS in row.text for row in mixed)
    word_counts = [
        sum(n_words(row.text) for row in rows) for rows in (anonymised, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3)
    assert sum(row.length for row in packed) == sum(
        len(reference_token_ids(WORD_LEVEL, row.text, 1)) for row in mixed
    )
    assert all(
        len(row.ids) == 2 * row.length and row.offset + row.length <= 4096
        for row in packed
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_cli_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys, request
):
    request.addfinalizer(lambda: spark.conf.unset(SURROGATE_KEY_SETTING))
    (tmp_path / "key").write_text("made up for the test")
    corpus_dir = write_tables(spark, tmp_path, CLEAN_ROWS + CORRUPTED_ROWS)
    arguments = [
        "--corpus",
        corpus_dir,
        "--output",
        f"{tmp_path}/out",
        "--secret-file",
        f"{tmp_path}/key",
    ]
    *upstream_stages, (last_name, last_stage) = corpus_pipeline.STAGES

    def fail_during_write(spark, docs_df, _):
        return docs_df.filter(
            F.assert_true(F.col("doc_id") < 0, "lost the cluster").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*upstream_stages, (last_name, fail_during_write)]
    )
    with pytest.raises(Exception, match="lost the cluster"):
        corpus_pipeline.main(arguments)
    completed_stages = [
        (name, lambda *_: pytest.fail("a finished stage ran again"))
        for name, _ in upstream_stages
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, (last_name, last_stage)]
    )
    corpus_pipeline.main(arguments)

    sequences = spark.read.parquet(capsys.readouterr().out.splitlines()[-1]).collect()
    mixed = spark.read.parquet(f"{tmp_path}/out/source_mixing/*").collect()
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == Counter(
        row.doc_id for row in mixed
    )
    assert len(mixed) > len(CLEAN_ROWS)


def test_stage_store_rejects_checkpoints_from_different_corpus(spark, tmp_path):
    root = Folder(spark, tmp_path)
    StageStore(root / "out", root / "one")
    with pytest.raises(ValueError, match="holds the results for"):
        StageStore(root / "out", root / "another")
