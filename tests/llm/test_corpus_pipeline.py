from random import Random

import pytest

import corpus_pipeline
from groundstop.session import create_small_dataframe, stage
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, mutate_text, random_text
from tests.support import sorted_rows


def write_inputs(spark, folder, rows, benchmark_items) -> str:
    make_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    create_small_dataframe(spark, [(0, 0)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents_from_previous_output(spark, tmp_path):
    rng = Random(16)
    texts = [random_text(rng, 150) for _ in range(8)]
    benchmark_text = random_text(rng, 30)
    injected_docs = {
        # Synthetic toxic text. Its clean near-duplicate must be retained.
        -5: f"{texts[0]} you stupid idiot, you worthless moron",
        10: texts[1].replace(" ", "  "),
        11: mutate_text(rng, texts[2], 2),
        12: f"{random_text(rng, 50)} {benchmark_text[20:120]} {random_text(rng, 50)}",
    }
    folder = write_inputs(
        spark,
        tmp_path,
        [*enumerate(texts), *injected_docs.items(), *EDGE_CASE_ROWS],
        [(1, benchmark_text)],
    )
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage_fn in corpus_pipeline.STAGES:
        output_df = stage(stage_fn(spark, docs_df, folder))
        dropped_ids[name] = {
            i
            for (i,) in set(sorted_rows(docs_df, "doc_id"))
            - set(sorted_rows(output_df, "doc_id"))
        }
        if name != "packing":
            assert output_df.columns == docs_df.columns and set(
                sorted_rows(output_df)
            ) <= set(sorted_rows(docs_df))
        docs_df = output_df
    assert dropped_ids == {
        "toxicity": {-5},
        "exact_dedup": {1, -1, 1001, 2**63 - 1, None},
        "near_dedup": {11},
        "decontamination": {12},
        "packing": set(),
    }
    assert docs_df.filter("doc_id = 1006").count() == 1


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_runs_end_to_end(spark, small_dir, tmp_path, is_empty):
    folder = write_inputs(spark, tmp_path, [], []) if is_empty else small_dir
    n_documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    n_packed = corpus_pipeline.run(spark, folder).filter("start = 0").count()
    assert 0.6 * n_documents <= n_packed <= 0.9 * n_documents
