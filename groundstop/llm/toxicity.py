"""Toxicity scoring based on fuzzy matches of abusive terms and their surrounding context."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.abuse_lexicon import INSULTS, learn_terms
from groundstop.llm.corpus import materialize, select_texts
from groundstop.llm.labelled import (
    MAX_TRAINING_ROWS,
    read_classifier,
    sample_training_data,
)
from groundstop.llm.levenshtein import MASK_SIGNS, NO_TERM, FuzzyLexicon, Term
from groundstop.session import collect_bounded
from groundstop.sources import storage

CONTEXT_WORDS = 4
QUOTATION_CHARS = 200
QUOTED_WEIGHT = 0.2
MISSPELLED_WEIGHT = 0.6
MAX_HARMLESS_WORDS = 5000

# Context cues within a term's sentence: (weight multiplier, max words before, max words after, cue
# words). Direct address raises the weight; reported speech, mentions and negation lower it.
_CUES = (
    (1.5, 4, 4, "you your yours yourself dich dein deine toi vous eres usted"),
    (
        0.4,
        4,
        0,
        "said says called calls calling wrote quoted sagte nannte dit traité dijo llamó",
    ),
    (
        0.3,
        2,
        0,
        "word words term terms insult insults slur phrase wort mot palabra insulto",
    ),
    (0.5, 2, 0, "not never hardly kein keine jamais nunca"),
)

_OTHER, _LETTER, _MASK, _SENTENCE_END, _QUOTE, _LINE_END = range(6)
_SCAN_SCHEMA = (
    "doc_id long, n_words long, "
    "hits array<struct<place: long, word: string, term: string, edits: int, weight: double>>"
)
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of similar but harmless words, and the weights for `_features`.

    The defaults work without training: two plain insults, or one aimed at someone, score as toxic.
    """

    terms: tuple[str, ...] = INSULTS
    harmless: tuple[str, ...] = ()
    weights: tuple[float, ...] = (-4.5, 6.5, 0.0, -0.5)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON so that its lexicon can be reviewed and edited."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(
            **{
                name: tuple(values)
                for name, values in read_classifier(spark, path).items()
            }
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hits` and a `score` from 0 to 1 per row.

    A hit is a word within edit distance 1 of a term with at least five letters, or 2 for at least
    nine, that starts with the term's first letter, a digit or a mask character (`*`, `@`, `$`).
    Stems and terms of three or four letters allow one digit or mask character in place of a
    letter; shorter terms must match exactly. A hit's `weight` is lower if it is misspelled, quoted,
    reported or negated, and higher if it is aimed at someone. Null or empty text has no hits and
    gets the same low score as any short harmless text.
    """
    log_odds = sum(
        weight * feature for weight, feature in zip(model.weights, _features())
    )
    return _scan(docs, model).withColumn("score", 1 / (1 + F.exp(-log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fine-tune a model on at most `max_rows` documents with `labels` (doc_id, label; 1 is toxic).

    Terms that predict toxic documents are added to the lexicon. Fuzzy matches that occur mostly in
    non-toxic documents are allowlisted. Weights are regularized toward those of `base_model`, so
    the model is unchanged if there are no labels.
    """
    sample = sample_training_data(docs, labels, max_rows)
    model = replace(
        base_model, terms=(*base_model.terms, *learn_terms(sample, base_model.terms))
    )
    labelled_hits = materialize(
        _scan(sample, model).join(sample.select("doc_id", "label"), "doc_id")
    )

    fuzzy_hits_by_word = (
        labelled_hits.select("label", F.inline("hits"))
        .filter("edits > 0")
        .groupBy("word")
    )
    allowlist_df = (
        fuzzy_hits_by_word.agg(
            F.avg("label").alias("toxic_share"), F.count("*").alias("n")
        )
        .filter("toxic_share < 0.5")
        .orderBy(F.desc("n"), "word")
        .limit(MAX_HARMLESS_WORDS)
    )
    allowlist = [row.word for row in allowlist_df.collect()]
    allowlist_col = F.split(F.lit(" ".join(allowlist)), " ")
    hits = F.filter("hits", lambda hit: ~F.array_contains(allowlist_col, hit.word))
    training_df = labelled_hits.withColumn("hits", hits).select("label", *_features())
    training_data = np.array(
        sorted(collect_bounded(training_df, max_rows, "training rows")), float
    )
    weights = _fit_logistic_regression(
        training_data.reshape(-1, len(base_model.weights) + 1), base_model.weights
    )
    return replace(model, harmless=(*base_model.harmless, *allowlist), weights=weights)


def _features() -> list[Column]:
    """Return the intercept and the log-scaled total hit weight, misspelled hit weight and text length."""

    def log_total_weight(hits: Column) -> Column:
        return F.log1p(F.aggregate(hits, F.lit(0.0), lambda acc, hit: acc + hit.weight))

    misspelled_hits = F.filter("hits", lambda hit: hit.edits > 0)
    log_length = F.log1p(F.col("n_words") / 100)
    return [
        F.lit(1.0),
        log_total_weight(F.col("hits")),
        log_total_weight(misspelled_hits),
        log_length,
    ]


def _fit_logistic_regression(
    training_data: np.ndarray, prior: Sequence[float]
) -> tuple[float, ...]:
    """Fit weights by Newton's method, L2-regularized toward `prior`. The first column is the label."""
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    weights = np.array(prior)
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())


def _scan(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    char_classes = _character_kinds()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            _Scanner(model, char_classes).scan, arrays.slice_text_batches(batches)
        )

    return select_texts(docs).mapInArrow(scan_partition, _SCAN_SCHEMA)


def _character_kinds() -> np.ndarray:
    """Build a character class lookup table for the Unicode BMP. Non-BMP characters separate words."""
    char_classes = np.array(
        [unicodedata.category(chr(c))[0] in "LMN" for c in range(1 << 16)], np.uint8
    )
    chars_by_class = {
        _MASK: MASK_SIGNS,
        _SENTENCE_END: ".!?;",
        _QUOTE: '"“”„«»',
        _LINE_END: "\n",
    }
    for char_class, characters in chars_by_class.items():
        char_classes[list(map(ord, characters))] = char_class
    return char_classes


def _parse_term(text: str) -> Term:
    letters = text.removesuffix("*")
    is_stem = text.endswith("*")
    if is_stem or len(letters) < 5:
        return Term(
            letters, max_edits=int(len(letters) >= 3), is_stem=is_stem, is_strict=True
        )
    return Term(text, max_edits=1 + (len(text) >= 9))


class _Scanner:
    """Matches abusive terms, cue words and allowlisted words in a single pass with one automaton."""

    def __init__(self, model: ToxicityModel, char_classes: np.ndarray) -> None:
        cues = [
            (word, cue_id)
            for cue_id, (*_, words) in enumerate(_CUES)
            for word in words.split()
        ]
        exact_words = [*(word for word, _ in cues), *model.harmless]
        self._lexicon = FuzzyLexicon(
            [*map(_parse_term, model.terms), *map(Term, exact_words)]
        )
        self._cue_of = np.full(len(model.terms) + len(exact_words) + 1, -1)
        self._cue_of[len(model.terms) :][: len(cues)] = [cue_id for _, cue_id in cues]
        self._terms = pa.array(model.terms, pa.string())
        self._kinds = char_classes

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.lower() for text in batch["text"].to_pylist()]
        joined_text = "\n".join(["", *texts, ""])
        codepoints = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(codepoints, mode="clip")
        in_word = char_classes == _LETTER
        in_word[1:-1] |= (char_classes[1:-1] == _MASK) & in_word[:-2] & in_word[2:]
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        bounds = np.searchsorted(
            starts, arrays.counts_to_bounds([len(text) + 1 for text in texts])
        )

        term_ids, distances = self._match(codepoints, char_classes, starts, ends)
        hit_idx = np.flatnonzero((term_ids != NO_TERM) & (term_ids < len(self._terms)))
        delimiters = np.flatnonzero(char_classes >= _SENTENCE_END)
        weights = MISSPELLED_WEIGHT ** np.minimum(distances[hit_idx], 1)
        weights *= self._cue_factors(
            hit_idx, term_ids, starts, delimiters[char_classes[delimiters] != _QUOTE]
        )
        weights[
            _is_quoted(starts[hit_idx], delimiters, char_classes[delimiters])
        ] *= QUOTED_WEIGHT

        hit_bounds = np.searchsorted(hit_idx, bounds)
        hits = pa.record_batch(
            {
                "place": hit_idx - bounds[arrays.parent_indices(hit_bounds)],
                "word": pa.array(
                    [joined_text[a:b] for a, b in zip(starts[hit_idx], ends[hit_idx])],
                    pa.string(),
                ),
                "term": self._terms.take(term_ids[hit_idx]),
                "edits": distances[hit_idx],
                "weight": weights,
            }
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "hits": arrays.list_array(hits.to_struct_array(), hit_bounds),
            }
        )

    def _match(
        self,
        codepoints: np.ndarray,
        char_classes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term ID and edit distance, extending `starts` and `ends` in place.

        A word is extended over a leading or trailing mask character only if that gives a closer
        match. The same character on both sides is treated as emphasis.
        """
        term_ids, distances = self._lexicon.match(codepoints, starts, ends)
        leading, trailing = (
            np.flatnonzero(char_classes[offsets] == _MASK)
            for offsets in (starts - 1, ends)
        )
        candidates = []
        for word_idx, before, after in ((leading, 1, 0), (trailing, 0, 1)):
            word_idx = word_idx[
                codepoints[starts[word_idx] - 1] != codepoints[ends[word_idx]]
            ]
            candidates.append(
                (word_idx, starts[word_idx] - before, ends[word_idx] + after)
            )
        for word_idx, *span in candidates:
            new_ids, new_distances = self._lexicon.match(codepoints, *span)
            is_closer = (new_ids != NO_TERM) & (
                (term_ids[word_idx] == NO_TERM) | (new_distances < distances[word_idx])
            )
            for current, updated in zip(
                (term_ids, distances, starts, ends), (new_ids, new_distances, *span)
            ):
                current[word_idx[is_closer]] = updated[is_closer]
        return term_ids, distances

    def _cue_factors(
        self,
        hit_idx: np.ndarray,
        term_ids: np.ndarray,
        starts: np.ndarray,
        sentence_ends: np.ndarray,
    ) -> np.ndarray:
        offsets = np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        window = np.clip(hit_idx[:, None] + offsets, 0, len(term_ids) - 1)
        sentence_ids = np.searchsorted(sentence_ends, starts[window])
        cue_ids = np.where(
            sentence_ids == sentence_ids[:, [CONTEXT_WORDS]],
            self._cue_of[term_ids[window]],
            -1,
        )
        factors = np.ones(len(hit_idx))
        for cue_id, (factor, before, after, _) in enumerate(_CUES):
            in_range = (-before <= offsets) & (offsets <= after)
            factors[(cue_ids[:, in_range] == cue_id).any(axis=1)] *= factor
        return factors


def _is_quoted(
    positions: np.ndarray, delimiters: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return whether each position is inside a short, single-line quotation."""
    quotes = delimiters[char_classes == _QUOTE]
    line_ends = delimiters[char_classes == _LINE_END]
    line_idx = np.searchsorted(line_ends, positions)
    closing_idx = np.searchsorted(quotes, positions)
    is_open = (closing_idx - np.searchsorted(quotes, line_ends[line_idx - 1])) % 2 == 1
    quotes = np.append(quotes, line_ends[-1])
    is_short = quotes[closing_idx] - quotes[closing_idx - 1] <= QUOTATION_CHARS
    return is_open & (quotes[closing_idx] < line_ends[line_idx]) & is_short
