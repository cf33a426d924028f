"""Lexicon of abusive terms: a seed list, extended with terms learned from labelled documents.

A term ending in `*` is a stem and matches any word with that prefix.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from groundstop.llm.corpus import materialize
from groundstop.session import broadcast_if_small, create_small_dataframe

# Common insults and profanity in English, German, French and Spanish.
INSULTS = tuple("""
    arsehole asshole bastard bitch bullshit clown cretin cunt dickhead dimwit disgusting douchebag
    dumb dumbass fuck* halfwit idiot idiotic imbecile jackass loser moron moronic motherfucker
    nitwit pathetic scum scumbag shithead slut stupid trash twat wanker whore worthless
    abschaum arschloch drecksau dummkopf hurensohn miststück schlampe trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile salaud salope
    cabrón estúpido gilipollas idiota imbécil malparido pendejo
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_CHARS = 40
_REQUIRED_HITS_PER_DOC = 2
_MIN_DISTINCT_CONTEXTS = 5
_SIDES = ("before", "after")
_PAGE_TERMS = 256


def learn_terms(
    sample: DataFrame,
    seed_terms: Sequence[str] = INSULTS,
    min_documents: int = 3,
    min_precision: float = 0.9,
) -> list[str]:
    """Learn words and stems, beyond `seed_terms`, that cover a bounded sample's toxic documents.

    Candidates must occur in at least `min_documents` toxic texts of `sample` (doc_id, text, label)
    and meet `min_precision`. They are selected greedily while they cover toxic documents that
    still have too few hits. A word is also selected if it occurs in several distinct contexts.
    Rare words from a heavily duplicated toxic text meet neither criterion.
    """
    distinct_docs = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    prev_words = F.array_prepend("word", "")
    next_words = F.slice("word", 2, F.size("word"))
    word_contexts = F.arrays_zip(
        "word", prev_words.alias("before"), next_words.alias("after")
    )
    occurrences = (
        distinct_docs.withColumn(
            "word", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
        )
        .select("doc_id", "label", F.inline_outer(word_contexts))
        .select(
            "doc_id",
            "label",
            "before",
            "after",
            F.explode(_candidate_terms(F.col("word"))).alias("term"),
        )
    )
    toxic_postings = materialize(
        occurrences.filter("label = 1 AND term IS NOT NULL")
        .groupBy("term", "doc_id")
        .agg(
            F.count("*").alias("n"),
            *(F.min(F.xxhash64(side)).alias(side) for side in _SIDES),
        )
        .groupBy("term")
        .agg(F.collect_list(F.struct("doc_id", "n", *_SIDES)).alias("uses"))
        .filter(F.size("uses") >= min_documents)
    )
    clean_counts = (
        occurrences.filter("label = 0")
        .join(broadcast_if_small(toxic_postings.select("term")), "term")
        .groupBy("term")
        .agg(F.count("*").alias("n_clean"))
    )
    n_toxic = F.size("uses")
    meets_precision = n_toxic >= min_precision * (n_toxic + F.col("n_clean"))
    candidates = materialize(
        toxic_postings.join(clean_counts, "term", "left")
        .fillna({"n_clean": 0})
        .withColumn("is_new", ~F.col("term").isin(*seed_terms))
        .filter(meets_precision | ~F.col("is_new"))
    )
    cover_terms = _greedy_set_cover(
        materialize(_prune_equivalent_terms(candidates)), min_gain=min_documents + 1
    )
    diverse_terms = [
        term
        for (term,) in candidates.filter(_has_diverse_contexts())
        .select("term")
        .collect()
    ]
    return sorted({*cover_terms, *diverse_terms} - set(seed_terms))


def _has_diverse_contexts() -> Column:
    """Check that a word has enough distinct neighbours on each side, with none in the majority."""
    is_diverse = ~F.col("term").endswith("*")
    for side in _SIDES:
        neighbours = F.col("uses")[side]
        # If a majority element exists, it must be the median of the sorted list.
        median = F.get(F.sort_array(neighbours), (F.size(neighbours) / 2).cast("int"))
        is_diverse &= F.size(F.array_distinct(neighbours)) >= _MIN_DISTINCT_CONTEXTS
        is_diverse &= 2 * F.size(F.array_remove(neighbours, median)) >= F.size(
            neighbours
        )
    return is_diverse


def _candidate_terms(word: Column) -> Column:
    """Return an array of the word and its stems, with nulls where it is too long or too short."""
    length = F.length(word)
    stems = (
        F.when(length >= n, F.concat(F.left(word, F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    )
    return F.array(F.when(length <= _MAX_TERM_CHARS, word), *stems)


def _specificity_order() -> list[Column]:
    return [F.col("term").endswith("*"), F.length("term").desc(), F.col("term")]


def _prune_equivalent_terms(candidates: DataFrame) -> DataFrame:
    """Keep only the top-ranked terms in each group with identical per-document `hits`.

    Every term in a group matches the same documents, so once the top `_REQUIRED_HITS_PER_DOC` are
    selected, the rest have no marginal gain.
    """

    def to_capped_hit(posting: Column) -> Column:
        capped_count = F.least(posting.n, F.lit(_REQUIRED_HITS_PER_DOC))
        return F.struct(posting.doc_id.alias("doc_id"), capped_count.alias("n"))

    hits = F.sort_array(F.transform("uses", to_capped_hit))
    rank_window = Window.partitionBy("hits").orderBy(
        "is_new", "n_clean", *_specificity_order()
    )
    return (
        candidates.select("term", "is_new", "n_clean", hits.alias("hits"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= _REQUIRED_HITS_PER_DOC)
        .drop("rank")
    )


def _greedy_set_cover(candidates: DataFrame, min_gain: int) -> list[str]:
    """Run lazy greedy set cover, fetching candidates in pages until none reaches `min_gain`.

    Gains never increase, so within a page a gain is recomputed only at the top of the heap. A term
    that drops below the page's last entry is deferred, as unfetched terms may now rank higher.
    """
    remaining_hits = defaultdict(lambda: _REQUIRED_HITS_PER_DOC)

    def make_heap_entry(candidate: Row) -> tuple:
        gain = sum(
            min(n, remaining_hits[doc_id])
            for doc_id, n in zip(candidate.doc_id, candidate.n)
        )
        gain -= _REQUIRED_HITS_PER_DOC * candidate.n_clean
        # Seed terms sort first. Ties on gain go to the most specific term.
        term = candidate.term
        return candidate.is_new, -gain, term.endswith("*"), -len(term), candidate

    selected_terms, is_last_page = [], False
    while not is_last_page:
        page = sorted(
            map(
                make_heap_entry,
                _fetch_candidate_page(
                    candidates, selected_terms, remaining_hits, min_gain
                ),
            )
        )
        heap = page.copy()
        is_last_page = len(page) < _PAGE_TERMS
        while heap:
            is_new, neg_gain, *_, candidate = entry = make_heap_entry(
                heapq.heappop(heap)[-1]
            )
            if (is_new and -neg_gain < min_gain) or (
                not is_last_page and entry > page[-1]
            ):
                continue
            if heap and entry > heap[0]:
                heapq.heappush(heap, entry)
                continue
            selected_terms.append(candidate.term)
            for doc_id, n in zip(candidate.doc_id, candidate.n):
                remaining_hits[doc_id] = max(remaining_hits[doc_id] - n, 0)
    return selected_terms


def _fetch_candidate_page(
    candidates: DataFrame,
    selected_terms: Sequence[str],
    remaining_hits: Mapping[int, int],
    min_gain: int,
) -> list[Row]:
    """Collect the top unselected candidates, given the `remaining_hits` each document needs."""
    spark = candidates.sparkSession
    selected_df = F.broadcast(
        create_small_dataframe(spark, zip(selected_terms), "term string")
    )
    remaining_df = F.broadcast(
        create_small_dataframe(
            spark, remaining_hits.items(), "doc_id long, lacking long"
        )
    )
    gain = F.sum(F.least("n", "lacking")) - _REQUIRED_HITS_PER_DOC * F.col("n_clean")
    top_candidates = (
        candidates.join(selected_df, "term", "left_anti")
        .select("term", "is_new", "n_clean", F.inline("hits"))
        .join(remaining_df, "doc_id", "left")
        .groupBy("term", "is_new", "n_clean")
        .agg(gain.alias("gain"))
        .filter(~F.col("is_new") | (F.col("gain") >= min_gain))
        .orderBy("is_new", F.desc("gain"), *_specificity_order())
        .limit(_PAGE_TERMS)
    )
    page = candidates.join(
        F.broadcast(top_candidates.select("term")), "term", "left_semi"
    )
    return page.select("term", "is_new", "n_clean", "hits.doc_id", "hits.n").collect()
