import re
from random import Random

import pytest

from groundstop.llm import jobs
from groundstop.llm.paragraph_dedup import (
    find_excerpt_clusters,
    find_paragraph_clusters,
    remove_repeated_paragraphs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    components_by_brute_force,
    make_corpus_df,
    mutate_text,
    random_text,
    shingles,
    read_stored_rows,
)
from tests.support import assert_rows, sorted_rows


def duplicates_by_brute_force(rows) -> list[tuple]:
    roots = components_by_brute_force(
        {
            (doc_id, *line.span()): shingles(line[0].decode())
            for doc_id, text in texts_by_id(rows).items()
            for line in re.finditer(rb"[^\n]*\n?", text.encode())
            if len(line[0].split()) >= 20
        }
    )
    return [(*span, *roots[span][:2], False) for span in roots if roots[span] != span]


def find_texts_with_repeats(texts: dict[int, str], n_words: int) -> set[int]:
    seen, matched_ids = set(), set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for start in range(len(words) - n_words + 1):
            if (ngram_hash := hash(tuple(words[start : start + n_words]))) in seen:
                matched_ids.add(doc_id)
            seen.add(ngram_hash)
    return matched_ids


def test_clusters_match_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir) + EDGE_CASE_ROWS
    duplicates_df = find_paragraph_clusters(make_corpus_df(spark, rows)).filter(
        "NOT kept"
    )
    assert_rows(duplicates_df, duplicates_by_brute_force(rows))


def test_job_removes_long_repeats_and_leaves_other_documents_unchanged(
    spark, small_dir
):
    texts = texts_by_id(read_stored_rows(small_dir))
    cleaned = dict(
        sorted_rows(jobs.deduplicated_paragraphs(spark, small_dir), "doc_id", "text")
    )
    changed = {doc_id for doc_id in texts if cleaned[doc_id] != texts[doc_id]}
    similar = {doc_id for doc_id, *_ in duplicates_by_brute_force(texts.items())}
    assert (
        similar | find_texts_with_repeats(texts, 50)
        <= changed
        <= similar | find_texts_with_repeats(texts, 30)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    expected = [
        (i, "" if i == 2**63 - 1 else text) for i, text in texts_by_id(rows).items()
    ]
    assert_rows(
        remove_repeated_paragraphs(make_corpus_df(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_finds_duplicate_passages_within_and_across_paragraphs(spark):
    rng = Random(18)
    passages = [random_text(rng, 50) for _ in range(40)]
    all_passages = passages + [passage.replace(" ", "\n", 25) for passage in passages]
    rows = enumerate(
        f"{random_text(rng, 200)} {passage} {random_text(rng, 9)}"
        for passage in all_passages
    )
    duplicates_df = find_excerpt_clusters(make_corpus_df(spark, rows)).filter(
        "NOT kept"
    )
    assert set(sorted_rows(duplicates_df, "doc_id", "first_doc_id")) == {
        (i + 40, i) for i in range(40)
    }


def test_exact_and_near_duplicates_cluster_under_first_occurrence(spark):
    rng = Random(7)
    passage = random_text(rng, 80)
    unique_text = random_text(rng, 40)
    boilerplate = "É stock phrase stays\n"
    near_duplicate = mutate_text(rng, passage, 1)
    dissimilar = mutate_text(rng, passage, 12)
    rows = [(3, f"{passage}\n{passage.upper()}"), (1, boilerplate + passage)]
    rows += [(2, f"{boilerplate}{near_duplicate}\n{unique_text}"), (4, dissimilar)]
    size = len(passage)
    offset = len(boilerplate.encode())
    assert_rows(
        find_paragraph_clusters(make_corpus_df(spark, rows)),
        [
            (1, offset, offset + size, 1, offset, True),
            (2, offset, offset + len(near_duplicate) + 1, 1, offset, False),
            (3, 0, size + 1, 1, offset, False),
            (3, size + 1, 2 * size + 1, 1, offset, False),
        ],
    )
