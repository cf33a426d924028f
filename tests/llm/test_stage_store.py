import pytest
from groundstop.llm.stage_store import StageStore
from tests.support import sorted_rows, stopped_before_writing


@pytest.fixture
def run(spark, tmp_path):
    """Provide a two-stage pipeline over table `in` that returns built stage names and output IDs."""

    def run_stages() -> tuple[list[str], list[int]]:
        docs_df, built_stages = spark.read.parquet(f"{tmp_path}/in"), []
        store = StageStore(spark, f"{tmp_path}/out", [docs_df])
        for name, condition in (("even", "doc_id % 2 = 0"), ("positive", "doc_id > 0")):
            docs_df = store.result(
                name, lambda: built_stages.append(name) or docs_df.filter(condition)
            )
        return built_stages, sorted(doc_id for (doc_id,) in sorted_rows(docs_df))

    spark.range(6).toDF("doc_id").write.parquet(f"{tmp_path}/in")
    return run_stages


def test_interrupted_run_resumes_after_last_completed_stage(run):
    with stopped_before_writing("positive.json"):
        run()
    assert run() == (["positive"], [2, 4])
    assert run() == ([], [2, 4])


def test_stages_rerun_when_input_changes_or_output_is_missing(spark, tmp_path, run):
    run()
    spark.range(6, 8).toDF("doc_id").write.parquet(f"{tmp_path}/in", mode="append")
    assert run() == (["even", "positive"], [2, 4, 6])
    for part_file in tmp_path.glob("out/positive-*/*.parquet"):
        part_file.unlink()
    assert run() == (["positive"], [2, 4, 6])
