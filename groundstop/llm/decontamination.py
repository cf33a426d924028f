"""Detect benchmark contamination in a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.corpus import prepare_documents, materialize
from groundstop.llm.window_sieve import WindowBloomFilter
from groundstop.llm.words import ALPHANUMERIC, TokenizedTexts
from groundstop.llm.wu_manber import WuManber

MAX_PASS_BYTES = 4 << 20

_MATCHES_SCHEMA = (
    "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_pass_bytes: int = MAX_PASS_BYTES,
) -> DataFrame:
    """Search all documents for every word window (n-gram) in `benchmark` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item
    shorter than a window is one window, and an item or document without words matches nothing.

    Returns each document's `n_words`, the zero-based positions of matched words (`hit_words`) and
    the matched `item_ids`. Both arrays are distinct and sorted. Items with a null id count towards
    `hit_words` only. Documents are deduplicated by id, and those with a null id are dropped.

    Texts are never shuffled. At most `max_pass_bytes` of items (or one larger item) are broadcast
    at a time. A larger benchmark takes several passes, but the corpus is still read only once: each
    pass scans only the candidates selected by a `WindowBloomFilter` built from all items.
    """
    documents = prepare_documents(docs)
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    parts = list(_split_by_size(materialize(items.distinct()), max_pass_bytes))
    if len(parts) == 1:
        return _search(documents, parts[0], window_words)

    bloom_filter = WindowBloomFilter(window_words, len(parts) * max_pass_bytes)
    for part in parts:
        bloom_filter.add(_tokenize_items(part.collect()))
    screened = materialize(_prefilter_documents(documents, bloom_filter))
    candidates = screened.filter(F.col("text").isNotNull())
    results = [materialize(_search(candidates, part, window_words)) for part in parts]
    agg_cols = [
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    clean = screened.filter(F.col("text").isNull()).select(
        "doc_id", "n_words", F.array(), F.array()
    )
    return (
        reduce(DataFrame.union, results)
        .groupBy("doc_id", "n_words")
        .agg(*agg_cols)
        .union(clean)
    )


def _split_by_size(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively split items by hash until each part fits in `max_bytes` or is a single item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    n_items, n_bytes = items.agg(F.count("*"), F.sum(item_bytes)).first()
    if n_items <= 1 or n_bytes <= max_bytes:
        yield items
        return
    in_first_half = F.xxhash64(F.lit(depth), F.to_json(F.struct("item_id", "text"))) < 0
    for predicate in (in_first_half, ~in_first_half):
        yield from _split_by_size(items.filter(predicate), max_bytes, depth + 1)


def _tokenize_items(items: Sequence[tuple[str | None, str]]) -> TokenizedTexts:
    return TokenizedTexts([text.encode() for _, text in items], ALPHANUMERIC)


def _prefilter_documents(
    documents: DataFrame, bloom_filter: WindowBloomFilter
) -> DataFrame:
    """Compute each document's `n_words`, and null its `text` if the filter rules out a match."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            words = TokenizedTexts(arrays.as_bytes(batch["text"]), ALPHANUMERIC)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "text": pc.if_else(
                        broadcast_filter.value.lets_through(words), batch["text"], None
                    ),
                }
            )

    return documents.mapInArrow(
        prefilter_batches, "doc_id long, n_words long, text string"
    )


def _search(documents: DataFrame, part: DataFrame, window_words: int) -> DataFrame:
    index = _WindowIndex(part.collect(), window_words)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            index.find, arrays.slice_text_batches(batches, 4 * arrays.SLICE_BYTES)
        )

    return documents.mapInArrow(search_batches, _MATCHES_SCHEMA)


class _WindowIndex:
    """Index of the distinct windows in benchmark items, with one matcher per window length.

    A matcher shifts by at most its pattern length, so short items would slow down a shared matcher.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, str]], window_words: int
    ) -> None:
        words = _tokenize_items(items)
        by_length: dict[int, dict[bytes, tuple[int, list]]] = defaultdict(dict)
        for (item_id, _), item_start, item_end in zip(
            items, words.bounds, words.bounds[1:]
        ):
            item_words = words.spelled(item_start, item_end)
            length = min(len(item_words), window_words)
            for start in range(len(item_words) - length + 1) if item_words else ():
                window = b" ".join(item_words[start : start + length])
                by_length[length].setdefault(window, (item_start + start, []))[
                    1
                ].append(item_id)
        self._matchers = []
        for length, windows in by_length.items():
            window_starts, item_ids = zip(*windows.values())
            self._matchers.append(
                (WuManber(words, np.array(window_starts), length), item_ids)
            )

    def find(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(arrays.as_bytes(batch["text"]), ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        item_ids_by_row = defaultdict(set)
        for matcher, item_ids in self._matchers:
            for starts, patterns in matcher.search(words):
                is_hit[starts[:, None] + np.arange(matcher.length)] = True
                rows = np.searchsorted(words.bounds, starts, "right") - 1
                for row, pattern in set(zip(rows.tolist(), patterns.tolist())):
                    item_ids_by_row[row].update(item_ids[pattern])
        positions = np.flatnonzero(is_hit)
        bounds = np.searchsorted(positions, words.bounds)
        positions -= words.bounds[arrays.parent_indices(bounds)]
        sorted_item_ids = [
            sorted(item_ids_by_row[row] - {None}) for row in range(len(batch))
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "hit_words": arrays.list_array(positions.astype(np.int32), bounds),
                "item_ids": pa.array(sorted_item_ids, pa.list_(pa.string())),
            }
        )
