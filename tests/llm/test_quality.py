from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from groundstop.llm import jobs
from groundstop.llm.labelled import sample_training_data
from groundstop.llm.quality import fit_rule_ensemble, extract_path_rules, score_quality
from groundstop.llm.text_statistics import STATISTICS, compute_text_statistics
from groundstop.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    held_out_accuracy_by_label,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows, assert_same_table, sorted_rows


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    report_df = jobs.quality_report(spark, data_dir)
    assert (
        min(
            held_out_accuracy_by_label(
                report_df, read_stored_rows(data_dir, "labels", "doc_id", "quality")
            )
        )
        >= 0.9
    )
    for doc_id, held_out, score, predicted in sorted_rows(report_df):
        assert (held_out, predicted) == (crc32(b"%d" % doc_id) % 5 == 0, score >= 0.3)

    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        report_df, "doc_id"
    )
    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_corpus_df(spark, read_stored_rows(data_dir)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_table(jobs.quality_report(spark, str(tmp_path)), report_df)


def test_lasso_model_is_sparse_and_scores_edge_cases(spark):
    rng = Random(12)
    rows = [
        (i, random_text(rng, rng.randrange(30, 90)) + " ###" * (i % 2) * 20)
        for i in range(300)
    ]
    noisy_labels = [(i, int(i % 2 == (rng.random() < 0.05))) for i in range(300)]
    model = fit_rule_ensemble(
        make_corpus_df(spark, rows), make_labels_df(spark, noisy_labels), lasso=0.05
    )
    assert 0 < len(model.weighted_rules) < 40

    scores = sorted_rows(
        score_quality(make_corpus_df(spark, rows + EDGE_CASE_ROWS), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    scores = dict(scores)
    assert (
        sum((scores[i] < 0.5) == i % 2 for i in range(300)) >= 290
        and scores[-1] == scores[1001]
    )


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], None),
        (EDGE_CASE_ROWS, [(1006, 1), (1007, None)], 2 / 3),
        (EDGE_CASE_ROWS, [(-1, 0), (1001, 1)], 0.5),
    ],
    ids=["empty", "one class", "no difference"],
)
def test_degenerate_training_data_yields_constant_score(spark, rows, labels, score):
    docs_df = make_corpus_df(spark, rows)
    scored_df = score_quality(
        docs_df, fit_rule_ensemble(docs_df, make_labels_df(spark, labels))
    )
    assert_rows(scored_df.select("score"), [(score,)] * len(rows))


def test_training_sample_is_bounded_and_excludes_conflicting_labels(spark):
    docs_df = make_corpus_df(spark, [(i, "text") for i in range(400)] * 2)
    labels_df = make_labels_df(
        spark, [(i, 1) for i in range(900)] + [(i, 0) for i in range(100)] + [(None, 1)]
    )
    ids = [
        doc_id
        for (doc_id,) in sorted_rows(
            sample_training_data(docs_df, labels_df, 25), "doc_id"
        )
    ]
    assert len(ids) == len(set(ids)) == 25 and set(ids) <= set(range(100, 400))


def test_extracts_a_rule_for_every_tree_path():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0
"""
    assert set(map(str, extract_path_rules(debug_string))) == {
        "n_words <= 9.5",
        "n_words <= 0.0001",
        "n_words <= 9.5 AND n_words > 0.0001",
        "n_words > 9.5",
    }


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = compute_text_statistics(
        make_corpus_df(spark, [(1, "Go go home.\n\n12 #\nGo go home."), (2, None)])
    )
    ratios = (
        2 / 21,
        2 / 21,
        2 / 21,
        1 / 21,
        6 / 8,
        0.0,
        2 / 8,
        2 / 8,
        4 / 8,
        5 / 6,
        2 / 3,
    )
    assert_rows(
        stats_df, [(1, 8.0, 21 / 8, 8 / 3, 4.0, *ratios), (2, *[0.0] * len(STATISTICS))]
    )
