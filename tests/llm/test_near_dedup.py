from random import Random

import numpy as np
import pytest

from groundstop.llm import arrays, jobs, jobs_sql, similarity
from groundstop.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    merge_components,
)
from groundstop.llm.minhash import BandingConfig, minhash, superminhash
from groundstop.llm.near_dedup import find_near_duplicates
from groundstop.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    components_by_brute_force,
    make_corpus_df,
    mutate_text,
    random_text,
    shingles,
)
from tests.support import assert_rows, assert_same_table, session_options


def deduplicate_by_brute_force(rows) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in components_by_brute_force(shingle_sets).items()
    ]


def test_report_matches_reference_sql(spark, data_dir, sql):
    assert_same_table(
        jobs.near_duplicate_report(spark, data_dir), sql(jobs_sql.NEAR_DUPLICATES)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    assert_rows(
        find_near_duplicates(make_corpus_df(spark, rows)),
        deduplicate_by_brute_force(rows),
    )


def test_splitting_buckets_into_blocks_preserves_all_links(spark):
    rng = Random(4)
    original = random_text(rng, 120)
    shared_prefix = random_text(rng, 30)
    variants = [
        mutate_text(rng, original, rng.randrange(1, 8), vocabulary=2)
        for _ in range(150)
    ]
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 3))
    boilerplate = [
        f"{shared_prefix} {random_text(rng, rng.randrange(2, 16))}" for _ in range(80)
    ]
    threshold_cases = [
        "a b c d e f g",
        "A b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a",
        "A",
    ]
    variants += [mutate_text(rng, text, 2) for text in variants[:40]]
    texts = variants + chain + boilerplate + threshold_cases
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        find_near_duplicates(make_corpus_df(spark, rows), block_sets=16),
        deduplicate_by_brute_force(rows),
    )


def check_groups_and_count_work(
    spark, monkeypatch, texts: list[str]
) -> tuple[int, int]:
    """Check clusters against brute force; count pivot comparisons and rows left for block comparison."""
    materializations = []
    original_materialize = similarity.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        materializations.append((materialized_df.columns, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    rows = list(enumerate(texts))
    assert_rows(
        find_near_duplicates(make_corpus_df(spark, rows)),
        deduplicate_by_brute_force(rows),
    )
    (n_comparisons,) = (
        n for columns, n in materializations if {"other", "linked"} <= set(columns)
    )
    (n_candidates,) = (
        n
        for columns, n in materializations
        if columns == ["bucket", "id", "n", "family"]
    )
    return n_comparisons, n_candidates


def test_large_cluster_requires_linear_comparisons(spark, monkeypatch):
    rng = Random(5)
    original = random_text(rng, 100)
    texts = [
        original,
        *(mutate_text(rng, original, rng.choice((1, 2, 8))) for _ in range(1500)),
    ]
    # There are over a million possible pairs, but each text is compared with at most one pivot per band.
    assert sum(check_groups_and_count_work(spark, monkeypatch, texts)) < 37 * len(texts)


def test_large_clusters_sharing_buckets_skip_pairwise_comparison(spark, monkeypatch):
    rng = Random(17)
    template = random_text(rng, 160)
    versions = [f"{template} {random_text(rng, 40)}" for _ in range(2)]
    texts = [mutate_text(rng, version, 1) for version in versions for _ in range(400)]
    n_comparisons, n_candidates = check_groups_and_count_work(spark, monkeypatch, texts)
    assert n_comparisons < 37 * len(texts) and n_candidates == 0


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(6).sample(range(60), 60)
    links = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 500),
    ]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components_df = connected_components(
            create_small_dataframe(spark, links, LINKS_SCHEMA).repartition(4)
        )
    assert_rows(
        components_df,
        [(i, 0) for i in range(1, 60)] + [(i, 100) for i in (*range(101, 300), 999)],
    )


def test_merging_components_relabels_all_members(spark):
    components_df = connected_components(
        create_small_dataframe(spark, [(2, 1), (4, 3), (8, 7)], LINKS_SCHEMA)
    )
    merged_df = merge_components(
        components_df, create_small_dataframe(spark, [(3, 5), (5, 1)], LINKS_SCHEMA)
    )
    assert_rows(merged_df, [(2, 1), (3, 1), (4, 1), (5, 1), (8, 7)])


def reference_superminhash(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64] * size
    for element in elements:
        order = list(range(size))
        draws = arrays.mix64(
            element + np.arange(1, size + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
            order[rank], order[swap_index] = order[swap_index], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], rank << 32 | draw % 2**32
            )
    return signature


def test_early_termination_does_not_change_signature():
    bounds = arrays.counts_to_bounds([1, 2, 7, 40, 600])
    elements = np.random.default_rng(0).integers(
        2**64, size=bounds[-1], dtype=np.uint64
    )
    expected = [
        reference_superminhash(subset, 32)
        for subset in np.split(elements, bounds[1:-1])
    ]
    assert superminhash(elements, bounds, 32).tolist() == expected


def test_superminhash_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(3000, 20), dtype=np.uint64)
    sides = (unions[:, :15].ravel(), unions[:, 5:].ravel())
    bounds = 15 * np.arange(3001)
    minhash_estimates, superminhash_estimates = (
        np.equal(*(signature_fn(side, bounds, 64) for side in sides)).mean(axis=1)
        for signature_fn in (minhash, superminhash)
    )
    assert (minhash_estimates.mean(), superminhash_estimates.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.005
    )
    assert superminhash_estimates.var() < 0.65 * minhash_estimates.var()


def test_banding_is_tuned_to_max_false_negative_rate():
    banding = BandingConfig.tuned(0.75, 1e-6, 160)
    assert banding == BandingConfig(bands=37, rows=4) and banding.miss(0.1) > 0.99
    with pytest.raises(ValueError, match="cannot keep the misses"):
        BandingConfig.tuned(0.1, 1e-9, 16)
