"""Text statistics for quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundstop.llm import arrays
from groundstop.llm.corpus import select_texts
from groundstop.llm.words import NON_BLANK, TokenizedTexts, build_shingle_sets

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_SHARES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
}

STATISTICS = (
    "n_words",
    "word_bytes",
    "words_per_line",
    "words_per_sentence",
    *_CHARACTER_SHARES,
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "stutter_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)


def compute_text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `doc_id`, `extra_cols` and `STATISTICS` per row. Statistics are 0 for null or empty text."""
    texts = select_texts(docs, *extra_cols)
    schema = ", ".join(
        [texts.drop("text").schema.toDDL(), *(f"{name} double" for name in STATISTICS)]
    )
    return texts.mapInArrow(_compute_batch_statistics, schema)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        stats = _compute_statistics(arrays.as_bytes(batch["text"]))
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            passthrough_columns | {name: stats[name] for name in STATISTICS}
        )


def _compute_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, NON_BLANK)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = list(map(len, lines))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.list_sums(word_values, words.bounds)

    def safe_divide(numerator, denominator) -> np.ndarray:
        return np.divide(numerator, np.maximum(denominator, 1))

    def count_distinct_ngrams(n: int) -> np.ndarray:
        return np.diff(build_shingle_sets(hashes, words.bounds[:-1], n_words, n)[1])

    def count_chars(charset: str) -> list[int]:
        return [
            len(text) - len(text.translate(None, charset.encode())) for text in texts
        ]

    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_letterless = ~np.logical_or.reduceat(is_letter, words.starts)
    repeats_previous = ~(
        arrays.run_starts(hashes)
        | arrays.run_starts(arrays.parent_indices(words.bounds))
    )
    n_bytes = sum_per_text(word_lengths)
    return {
        "n_words": n_words.astype(float),
        "word_bytes": safe_divide(n_bytes, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "words_per_sentence": safe_divide(
            n_words, sum_per_text(np.isin(data[words.ends - 1], list(b".!?")))
        ),
        **{
            name: safe_divide(count_chars(charset), n_bytes)
            for name, charset in _CHARACTER_SHARES.items()
        },
        "short_word_share": safe_divide(sum_per_text(word_lengths <= 3), n_words),
        "long_word_share": safe_divide(sum_per_text(word_lengths > 24), n_words),
        "letterless_word_share": safe_divide(sum_per_text(is_letterless), n_words),
        "stutter_share": safe_divide(sum_per_text(repeats_previous), n_words),
        "distinct_word_share": safe_divide(count_distinct_ngrams(1), n_words),
        "distinct_trigram_share": safe_divide(count_distinct_ngrams(3), n_words - 2),
        "distinct_line_share": safe_divide(
            [len(set(text_lines)) for text_lines in lines], n_lines
        ),
    }
