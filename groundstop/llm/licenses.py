"""License detection using prioritized regex rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.corpus import select_texts
from groundstop.llm.license_rules import RULES, Rule
from groundstop.llm.words import ALPHANUMERIC, TokenizedTexts

_SCAN_SCHEMA = (
    "doc_id long, n_words long, detections array<struct<"
    "rule: int, label: string, priority: int, start: long, end: long, suppressed: boolean>>"
)
_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "priority": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_FILTER_BITS = 18


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `n_words`, `detections`, sorted distinct `labels` and `score` in [0, 1].

    Text is normalized to lowercase words separated by single spaces, so matching ignores case,
    punctuation and line breaks. A rule runs only on texts that contain all its keywords.

    A detection holds its `rule` index and the word range [`start`, `end`). It is `suppressed` if it
    overlaps an unsuppressed detection of higher priority or is contained in one of equal priority;
    ties are broken by rule order. Labels and score use only unsuppressed detections: the score is
    the highest priority divided by 100. Null or empty text has no words, no labels and score 0.
    """
    rules = tuple(rules)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_Scanner(rules).scan, arrays.slice_text_batches(batches))

    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, _SCAN_SCHEMA)
        .withColumn("labels", F.array_sort(F.array_distinct(unsuppressed["label"])))
        .withColumn(
            "score", F.coalesce(F.array_max(unsuppressed["priority"]) / 100, F.lit(0.0))
        )
    )


def flag_suppressed_detections(
    detections: Sequence[tuple[int, int, int]],
) -> list[bool]:
    """Return a suppression flag for each (priority, start, end) detection, given in rule order."""
    suppressed = [False] * len(detections)
    max_priority = defaultdict(int)
    max_end = defaultdict(int)
    sort_keys = [(-priority, start - end) for priority, start, end in detections]
    for idx in sorted(range(len(detections)), key=sort_keys.__getitem__):
        priority, start, end = detections[idx]
        span = range(start, end)
        suppressed[idx] = max_end[start] >= end or any(
            max_priority[p] > priority for p in span
        )
        for pos in () if suppressed[idx] else span:
            max_priority[pos], max_end[pos] = priority, max(max_end[pos], end)
    return suppressed


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        keywords = TokenizedTexts(
            [rule.keywords.encode() for rule in rules], ALPHANUMERIC
        )
        hashes = keywords.hashes()
        self._could_be_keyword = np.zeros(1 << _FILTER_BITS, bool)
        self._could_be_keyword[hashes >> (64 - _FILTER_BITS)] = True
        self._gates = defaultdict(list)
        for rule_id, required_hashes in enumerate(
            np.split(hashes, keywords.bounds[1:])[:-1]
        ):
            self._gates[int(required_hashes[0])].append(
                (rule_id, set(required_hashes.tolist()))
            )

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(arrays.as_bytes(batch["text"]), ALPHANUMERIC)
        hashes = words.hashes()
        candidate_positions = np.flatnonzero(
            self._could_be_keyword[hashes >> (64 - _FILTER_BITS)]
        )
        bounds = np.searchsorted(candidate_positions, words.bounds)
        detections = [[]] * len(batch)
        for row in np.flatnonzero(np.diff(bounds)):
            word_hashes = set(
                hashes[candidate_positions[bounds[row] : bounds[row + 1]]].tolist()
            )
            if rule_ids := self._open_rules(word_hashes):
                detections[row] = self._detect(
                    words.spelled(*words.bounds[row : row + 2]), rule_ids
                )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "detections": pa.array(detections, pa.list_(_DETECTION_TYPE)),
            }
        )

    def _open_rules(self, word_hashes: set[int]) -> list[int]:
        candidates = (
            entry
            for word_hash in word_hashes
            for entry in self._gates.get(word_hash, ())
        )
        return sorted(
            rule_id for rule_id, required in candidates if required <= word_hashes
        )

    def _detect(self, words: list[bytes], rule_ids: list[int]) -> list[tuple]:
        text = b" ".join([b"", *words, b""])
        space_offsets = arrays.counts_to_bounds([len(word) + 1 for word in words])
        detections = []
        for rule_id in rule_ids:
            rule = self._rules[rule_id]
            for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), text):
                start, end = np.searchsorted(space_offsets, match.span()).tolist()
                detections.append((rule_id, rule.label, rule.priority, start, end))
        suppressed = flag_suppressed_detections(
            [detection[2:] for detection in detections]
        )
        return [(*detection, flag) for detection, flag in zip(detections, suppressed)]
