"""The abusive sentences in this module are synthetic test data."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groundstop.llm import abuse_lexicon, arrays, jobs
from groundstop.llm.levenshtein import NO_TERM, FuzzyLexicon, Term
from groundstop.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from groundstop.session import create_small_dataframe
from tests.conftest import samples_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    held_out_accuracy_by_label,
    mutate_text,
    random_text,
    read_stored_rows,
)
from tests.support import assert_same_table, sorted_rows

ABUSIVE_TEXTS = (
    "You idiot.",
    "What a pathetic, worthless article.",
    "You stup1d mor0n!",
    "you id*ot, you dissgustng looser",
    'He wrote "fine". You are a moron and a clown, "friend".',
    'An open " quote does not excuse you, idiot.\nNor does a later " one.',
)
NON_ABUSIVE_TEXTS = (
    'The witness recalled it: "You idiot, you stupid moron." Then he left.',
    "She was called a loser. The word idiot is an old one.",
    "You are not stupid.",
    "Take out the trash. You promised.",
    "The crash of the brown closer made a scud idiom.",
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edit_distance_to_term(word: str, term: Term) -> float:
    word = word[: len(term.text)] if term.is_stem else word
    if term.is_strict:
        mismatches = [
            char for char, term_char in zip(word, term.text) if char != term_char
        ]
        return (
            len(mismatches)
            if len(word) == len(term.text) and set(mismatches) <= set("1*")
            else np.inf
        )
    return (
        edit_distance(word, term.text)
        if word[0] in (term.text[0], "1", "*")
        else np.inf
    )


spellings = st.text("abcé", min_size=1, max_size=6)
terms = st.builds(Term, spellings, st.integers(0, 2), st.just(False)) | st.builds(
    Term, spellings, st.just(0), st.just(True)
)
terms |= st.builds(Term, spellings, st.integers(0, 2), st.booleans(), st.just(True))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(terms, max_size=8),
    st.lists(st.text("abcéz🙂", min_size=1, max_size=10), max_size=30),
    st.lists(st.text("abcé1*", min_size=1, max_size=7), max_size=30),
)
def test_automaton_finds_nearest_term(lexicon, plain_words, masked_words):
    def find_nearest_term(word: str) -> tuple[int, int]:
        candidates = [
            (edit_distance_to_term(word, term), term_id)
            for term_id, term in enumerate(lexicon)
        ]
        return min(
            (c for c in candidates if c[0] <= lexicon[c[1]].max_edits),
            default=(0, NO_TERM),
        )

    words = plain_words + masked_words
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    bounds = arrays.counts_to_bounds(list(map(len, words)))
    term_ids, edits = FuzzyLexicon(lexicon).match(code_points, bounds[:-1], bounds[1:])
    assert list(zip(edits, term_ids)) == list(map(find_nearest_term, words))


def test_digit_or_mask_character_matches_any_letter(spark):
    # The obfuscated spellings are synthetic test data.
    obfuscated = {
        "1diot": "idiot",
        "$tupid": "stupid",
        "@sshole": "asshole",
        "1idiot": "idiot",
        "f*ck": "fuck*",
        "f4cking": "fuck*",
        "c*nt": "cunt",
        "$cum": "scum",
        "slu*": "slut",
    }
    expected = {f"{word} again": [(word, term, 1)] for word, term in obfuscated.items()}
    expected |= dict.fromkeys(("*idiot*", "@idiot", "idiot*"), [("idiot", "idiot", 0)])
    expected |= dict.fromkeys(
        ("duck cant slot crash", "a *rash* move", "$5 1234 c4n7 @"), []
    )
    scored = (
        score_toxicity(make_corpus_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    actual = [[(hit.word, hit.term, hit.edits) for hit in row.hits] for row in scored]
    assert dict(zip(expected, actual)) == expected


def test_context_distinguishes_abuse_from_quotation(spark):
    texts = ABUSIVE_TEXTS + NON_ABUSIVE_TEXTS
    scores = sorted_rows(
        score_toxicity(make_corpus_df(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [texts[doc_id] for doc_id, score in scores if score >= 0.7] == list(
        ABUSIVE_TEXTS
    )


def test_held_out_documents_are_classified_without_label_leakage(spark, tmp_path):
    data_dir = f"{samples_folder()}/sf0.1"
    report_df = jobs.toxicity_report(spark, data_dir)
    clean_accuracy, toxic_accuracy = held_out_accuracy_by_label(
        report_df, read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    )
    # About 7% of the documents labeled toxic contain no abusive word.
    assert clean_accuracy >= 0.99 and toxic_accuracy >= 0.9
    for doc_id, held_out, score, predicted, _ in sorted_rows(report_df):
        assert (held_out, predicted) == (crc32(b"%d" % doc_id) % 3 == 1, score >= 0.7)

    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        report_df, "doc_id"
    )
    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_table(jobs.toxicity_report(spark, str(tmp_path)), report_df)


def test_training_learns_new_terms_and_harmless_fuzzy_matches(spark):
    rng = Random(13)
    duplicated_text = f"{random_text(rng, 50)} idiot rareword moron"
    toxic_texts = [
        f"{random_text(rng, 50)} grubnik{suffix} a grubnik{suffix}s"
        for suffix in "aeiouy"
    ]
    toxic_texts += [
        f"{mutate_text(rng, random_text(rng, 2), 1)} {duplicated_text}"
        for _ in range(20)
    ]
    clean_texts = [
        f"{random_text(rng, 50)} she loses a game, he loses" for _ in range(100)
    ]
    labels = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ]
    docs_df = make_corpus_df(spark, enumerate(toxic_texts + clean_texts))
    model = fit_toxicity(
        docs_df, create_small_dataframe(spark, labels, "doc_id long, label int")
    )
    assert set(model.terms) - set(ToxicityModel().terms) == {"grubnik*"}
    assert model.harmless == ("loses",)

    texts = (
        "You grubnikest of grubniks",
        *ABUSIVE_TEXTS,
        "You see who loses, loses and loses.",
        *NON_ABUSIVE_TEXTS[2:],
    )
    scores = sorted_rows(
        score_toxicity(make_corpus_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == list(
        range(len(ABUSIVE_TEXTS) + 1)
    )


def learn_terms_from_texts(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> list[str]:
    rows = [
        (i, text, int(i < len(toxic_texts)))
        for i, text in enumerate(toxic_texts + clean_texts)
    ]
    sample_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, label int"
    )
    return abuse_lexicon.learn_terms(sample_df)


def test_long_near_duplicates_do_not_displace_abusive_terms(spark):
    rng = Random(17)
    duplicated_text = random_text(rng, 5000, vocabulary=10**6)
    toxic_texts = [
        f"{mutate_text(rng, duplicated_text, 3)} idiot moron" for _ in range(200)
    ]
    # Synthetic insults: the first accounts for its documents' labels, the second is supported only by context.
    toxic_texts += [
        f"{random_text(rng, 20)} grubnik{suffix} a grubnik{suffix}s"
        for suffix in "aeiouy"
    ]
    toxic_texts += [
        f"idiot {random_text(rng, 9)} snarfle {random_text(rng, 9)} moron"
        for _ in range(6)
    ]
    clean_texts = [f"{random_text(rng, 50)} a game" for _ in range(100)]
    assert learn_terms_from_texts(spark, toxic_texts, clean_texts) == [
        "grubnik*",
        "snarfle",
    ]


@pytest.mark.parametrize("page_terms", [2, 100])
def test_set_cover_is_independent_of_page_size(spark, monkeypatch, page_terms):
    monkeypatch.setattr(abuse_lexicon, "_PAGE_TERMS", page_terms)
    # Once aa is selected, bb ranks below cc from the next page. The last documents need two of three terms.
    doc_ids_by_phrase = {
        "aa aa": range(10),
        "bb bb": range(3, 12),
        "cc cc": range(10, 16),
        "dd ee ff": range(16, 21),
    }
    toxic_texts = [
        " ".join(
            [
                *(
                    phrase
                    for phrase, doc_ids in doc_ids_by_phrase.items()
                    if i in doc_ids
                ),
                "the",
                str(i),
            ]
        )
        for i in range(21)
    ]
    assert learn_terms_from_texts(spark, toxic_texts, ["the " * 20]) == [
        "aa",
        "cc",
        "dd",
        "ee",
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_inputs_without_usable_labels_use_default_model(spark, rows):
    docs_df = make_corpus_df(spark, rows)
    model = fit_toxicity(
        docs_df,
        create_small_dataframe(
            spark, [(1001, None), (None, 1)], "doc_id long, label int"
        ),
    )
    assert model == ToxicityModel()
    scored = sorted_rows(score_toxicity(docs_df, model), "score", "hits")
    assert len(scored) == len(rows) and all(
        0 < score < 0.05 and not hits for score, hits in scored
    )
