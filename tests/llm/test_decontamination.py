from random import Random

import numpy as np
import pytest

from groundstop.llm import decontamination, jobs, jobs_sql
from groundstop.llm.decontamination import find_contamination
from groundstop.llm.window_sieve import WindowBloomFilter
from groundstop.llm.words import ALPHANUMERIC, TokenizedTexts
from groundstop.llm.wu_manber import WuManber
from groundstop.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    texts_by_id,
    make_corpus_df,
    random_text,
)
from tests.support import assert_rows, assert_same_table

EDGE_CASE_ITEMS = [(1, None), (2, "?!"), (None, "twice"), (9, "ONE-ID")]
EDGE_CASE_ITEMS += [(10, "two texts"), (10, "ÀB"), (3, EDGE_CASE_ROWS[0][1])]


def decontaminate_by_brute_force(rows, items, window: int) -> list[tuple]:
    item_ids_by_ngram, results = {}, []
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in texts_by_id(rows).items():
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, items, window=10, **options):
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    result_df = find_contamination(
        make_corpus_df(spark, rows), benchmark_df, window, **options
    )
    assert_rows(result_df, decontaminate_by_brute_force(rows, items, window))


def test_report_matches_reference_sql(spark, data_dir, sql):
    assert_same_table(
        jobs.contamination_report(spark, data_dir), sql(jobs_sql.CONTAMINATION)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_ROWS, EDGE_CASE_ITEMS), ([], EDGE_CASE_ITEMS), (EDGE_CASE_ROWS, [])],
    ids=["odd", "no documents", "no items"],
)
def test_handles_edge_cases(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("max_pass_bytes", [10**6, 400])
def test_matches_overlapping_variable_length_windows_in_one_or_more_passes(
    spark, max_pass_bytes
):
    rng = Random(10)
    rows = [(i, random_text(rng, rng.randrange(300), vocabulary=5)) for i in range(60)]
    items = [
        (i, random_text(rng, rng.randrange(3, 14), vocabulary=5)) for i in range(30)
    ]
    assert_matches_brute_force(spark, rows, items, 6, max_pass_bytes=max_pass_bytes)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "no documents"])
def test_handles_edge_cases_in_multiple_passes(spark, rows):
    assert_matches_brute_force(spark, rows, EDGE_CASE_ITEMS, max_pass_bytes=100)


def test_multi_pass_search_skips_clean_documents(spark, monkeypatch):
    rng = Random(18)
    searched_counts = []
    original_search = decontamination._search
    items = [(i, random_text(rng, rng.randrange(4, 40))) for i in range(100)]
    rows = [
        (i, f"{random_text(rng, 200)} {items[i][1] if i < 5 else ''}")
        for i in range(300)
    ]

    def search_spy(docs_df, *args):
        searched_counts.append(docs_df.count())
        return original_search(docs_df, *args)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    assert_matches_brute_force(spark, rows, items, max_pass_bytes=5000)
    assert len(searched_counts) > 2 and max(searched_counts) < 10


@pytest.mark.parametrize("n_bytes", [1, 50, 100_000])
def test_bloom_filter_has_no_false_negatives_at_any_size(n_bytes):
    rng = Random(19)
    bloom_filter = WindowBloomFilter(4, n_bytes)
    items = [random_text(rng, n).encode() for n in (0, 1, 2, 3, 4, 5, 30)]
    bloom_filter.add(TokenizedTexts(items, ALPHANUMERIC))
    windows = [
        b" ".join(words[start : start + 4])
        for words in map(bytes.split, items[1:])
        for start in range(max(len(words) - 3, 1))
    ]
    assert bloom_filter.lets_through(TokenizedTexts([b"", *windows], ALPHANUMERIC))[
        1:
    ].all()


def test_wu_manber_skips_most_words_in_clean_text(monkeypatch):
    rng = Random(11)
    items, text = (
        TokenizedTexts([random_text(rng, n).encode()], ALPHANUMERIC)
        for n in (500, 50_000)
    )
    hashed_indices, original_hashes = [], text.hashes
    monkeypatch.setattr(
        text,
        "hashes",
        lambda indices: hashed_indices.extend(indices) or original_hashes(indices),
    )
    assert not any(
        len(starts) for starts, _ in WuManber(items, np.arange(491), 10).search(text)
    )
    assert len(hashed_indices) < 0.3 * len(text)
