"""Test which pipeline stages rerun after an interruption or an input change."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline


def test_resume_reruns_only_missing_or_stale_stages(
    spark, tiny_dir, tmp_path, output_dir, monkeypatch
):
    completed_stages, failing_stages = [], {"second"}

    def make_stage(name: str):
        def run_stage(spark, docs, sf_dir):
            if name in failing_stages:
                raise InterruptedError
            completed_stages.append(name)
            return docs

        return name, run_stage

    def write_input(table_name: str, n_rows: int) -> None:
        file_name = f"{table_name}.parquet"
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{file_name}")[:n_rows], tmp_path / file_name
        )

    def run_pipeline(resume: bool = True) -> tuple[int, list[str]]:
        completed_stages.clear()
        return (
            corpus_pipeline.run(spark, str(tmp_path), output_dir, resume).count(),
            completed_stages,
        )

    stage_names = ["first", "second", "third"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, stage_names)))
    write_input("documents", 10)
    write_input("labels", 10)
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == (10, stage_names[1:])
    assert run_pipeline() == (10, [])
    assert run_pipeline(resume=False) == (10, stage_names)
    write_input("documents", 20)
    assert run_pipeline() == (20, stage_names)
    write_input("labels", 20)
    assert run_pipeline() == (20, stage_names)
