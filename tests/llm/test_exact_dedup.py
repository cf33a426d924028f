from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from groundstop.llm import exact_dedup, jobs, jobs_sql
from groundstop.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, make_corpus_df, random_text
from tests.support import assert_rows, assert_same_table


def deduplicate_by_brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, doc_id in group
    ]


def test_report_matches_reference_sql(spark, data_dir, sql):
    assert_same_table(
        jobs.exact_duplicate_report(spark, data_dir), sql(jobs_sql.EXACT_DUPLICATES)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    assert_rows(
        find_exact_duplicates(make_corpus_df(spark, rows)),
        deduplicate_by_brute_force(rows),
    )


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "ab"), (2, "a b"), (3, "a\tb"), (4, "a b"), (5, "AB"), (6, "ba")]
    result_df = find_exact_duplicates(make_corpus_df(spark, rows)).select(
        "doc_id", "keep_id"
    )
    assert_rows(result_df, [(1, 2), (2, 2), (3, 2), (4, 4), (5, 5), (6, 6)])


@pytest.mark.parametrize("hash_bits", [1, 9])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bits):
    rng = Random(2)
    texts = [random_text(rng, rng.randrange(14), vocabulary=2) for _ in range(200)]
    rows = list(enumerate(texts + [f" {text}" for text in texts[:50]]))
    assert_rows(
        find_exact_duplicates(make_corpus_df(spark, rows), 1, 12, hash_bits),
        deduplicate_by_brute_force(rows),
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = random_text(Random(3), 9000).replace("w1", "é")
    docs_df = make_corpus_df(spark, [(1, text), (2, f"a new beginning {text}")])
    chunked_df = docs_df.select(
        "doc_id", content_defined_chunks(F.col("text"), 64, 4096)
    )
    (_, before), (_, after) = sorted(chunked_df.collect())
    assert "".join(before).encode("latin-1") == text.encode()
    assert len(before) > 20 and len(set(before) - set(after)) <= 2


def test_plans_have_no_python_or_window_operators(spark, monkeypatch):
    captured_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(
        find_exact_duplicates(make_corpus_df(spark, [(1, "a"), (2, "a")]))
    )
    plan_text = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        node in plan_text for node in ("Python", "Pandas", "Arrow", "Window")
    )
