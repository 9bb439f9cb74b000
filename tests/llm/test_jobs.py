"""Test the corpus jobs and pipeline on the sf0.01 tables."""

import os
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from parcelweave.cli import main
from parcelweave.llm import jobs, lines
from parcelweave.llm.sql import load_query
from parcelweave.llm.tables import read_training_labels
from parcelweave.sources.store import TableStore
from tests.llm.made_up import EDGE_CASE_TEXTS, by_id, replace_random_words, random_text
from tests.support import assert_same_rows, read_rows, select


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.exact_dedup, jobs.quality_rules]
)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(f"{corpus_dir}/documents.parquet"))
    assert_same_rows(job(spark, corpus_dir), select(conn, load_query(job.__name__)))


def test_line_dedup_uses_no_python_udfs(spark, corpus_dir, monkeypatch):
    # Disable intermediate materialization so the plan includes every step.
    monkeypatch.setattr(lines, "materialize", lambda df: df)
    plan = (
        jobs.line_dedup(spark, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "job, label, accuracy",
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.93)],
)
def test_classifier_is_accurate_on_held_out_labels(
    spark, corpus_dir, job, label, accuracy
):
    scored = by_id(job(spark, corpus_dir))
    held_out = [
        row
        for row in read_rows(corpus_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    num_correct = sum(
        scored[row["doc_id"]]["predicted"] == row[label] for row in held_out
    )
    assert num_correct >= accuracy * len(held_out) > 0
    training_labels = by_id(read_training_labels(spark, corpus_dir))
    assert not any(scored[doc_id]["held_out"] for doc_id in training_labels)


def test_cli_runs_byte_pair_round_trip(spark, tiny_dir, output_dir):
    main(["byte_pair_round_trip", tiny_dir, f"--result={output_dir}"], [jobs])
    actual = by_id(spark.read.parquet(output_dir))
    for row in read_rows(tiny_dir, "documents"):
        assert (
            actual[row["doc_id"]]["decoded_sha256"]
            == sha256(row["text"].encode()).hexdigest()
        )


def test_pipeline_handles_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{tiny_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, tmp_path, output_dir
):
    # Add test cases to the corpus. All are synthetic, including the insults.
    clean = random_text(2, 300)
    one_line = random_text(3, 300, per_line=300)
    injected = {
        5000: clean,
        5001: f"{random_text(4, 100)} stupid worthless idiot",
        5002: clean,
        5003: one_line,
        5004: replace_random_words(one_line, 0, 2),
        5005: f"{random_text(5, 200)} {one_line[:900].rpartition(' ')[0]} end",
        **dict(enumerate(EDGE_CASE_TEXTS, 6000)),
    }
    rows = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in injected.items()
    ]
    source = pq.read_table(f"{corpus_dir}/documents.parquet")
    documents = source.from_pylist(
        [*source.to_pylist(), *rows, rows[0], {}], source.schema
    )
    documents = documents.append_column("row", documents["lang"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    stage_dfs = [
        TableStore(spark, output_dir).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == [*source.column_names, "row"] for df in stage_dfs)
    stages = list(map(by_id, stage_dfs))
    dropped_ids = [injected.keys() - stage.keys() for stage in stages]
    assert dropped_ids == [{5001}, {5001, 5002}, *[{5001, 5002, 5004, 6005}] * 2]
    final = stages[-1]
    assert [final[n]["text"] for n in (5000, 5003, 6000)] == [clean, one_line, None]
    assert final[5005]["text"] == f"{random_text(5, 200)} end"
    assert all(
        row["n_chars"] == len(row["text"]) for row in final.values() if row["text"]
    )
    assert by_id(result_df).keys() == final.keys()
