"""Incremental token counting that applies edits without re-tokenizing whole documents.

Each document stores a segment tree alongside its text. Leaves are runs of whole pre-tokens, and
each node holds the character and token counts of its subtree. Edits are located by character
count. Only leaves that overlap an edit or an adjacent character are re-encoded, and their
ancestors' sums are then updated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.corpus import select_texts
from groundstop.llm.encoding import Encoder, broadcast_tokenizer

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
LEAF_SEGMENTS = 24

_TOKEN_COUNTS_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"

Leaves = tuple[list[int], list[int]]


class TokenTree:
    """Segment tree of `chars` and `tokens` sums. Node `i` has children `2i` and `2i + 1`; the root is 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: Leaves) -> TokenTree:
        return cls(*map(_build_sum_tree, leaves))

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        return cls(*np.frombuffer(data, "<u4").reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        return np.array((self.chars, self.tokens), "<u4").tobytes()

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, changes: list[tuple[range, Leaves]]) -> None:
        """Replace leaf ranges, given in ascending order, growing the tree if needed."""
        fits_in_place = all(len(leaves[0]) <= len(nodes) for nodes, leaves in changes)
        for metric_idx, sums in enumerate((self.chars, self.tokens)):
            first_leaf = len(sums) // 2
            for nodes, leaves in reversed(changes):
                padding = [0] * (len(nodes) - len(leaves[metric_idx]))
                sums[nodes.start : nodes.stop] = leaves[metric_idx] + padding
                while fits_in_place and nodes.start > 1:
                    nodes = range(nodes.start // 2, nodes[-1] // 2 + 1)
                    for node in nodes:
                        sums[node] = sums[2 * node] + sums[2 * node + 1]
            if not fits_in_place:
                del sums[:first_leaf]
        if not fits_in_place:
            self.tokens = _build_sum_tree(
                [n for n, n_chars in zip(self.tokens, self.chars) if n_chars]
            )
            self.chars = _build_sum_tree([n_chars for n_chars in self.chars if n_chars])


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and `tree` per row. Null text is treated as empty."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.slice_text_batches(batches, 8 * arrays.SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            trees = list(
                map(
                    TokenTree.over, _build_leaves(encoder, batch["text"], LEAF_SEGMENTS)
                )
            )
            yield _build_counts_batch(batch["doc_id"], batch["text"], trees)

    return select_texts(docs).mapInArrow(count_partition_tokens, _TOKEN_COUNTS_SCHEMA)


def apply_edits(
    counts_df: DataFrame, tokenizer_file: str, edits: str = "edits"
) -> DataFrame:
    """Apply edits to texts and update their token counts and trees. The result can be edited again.

    The `edits` column has type `EDITS_SCHEMA`. Each edit replaces `length` characters at `start`,
    a zero-based offset into the original text. Ranges are clipped to the text and to exclude
    overlap with earlier-starting edits; edits with the same start keep their order. A null list or
    start is a no-op, a null length is treated as 0, and a null replacement as empty.

    `n_encoded_chars` is the number of characters in the new text that were re-encoded.
    """
    tokenizer_broadcast = broadcast_tokenizer(counts_df.sparkSession, tokenizer_file)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.slice_text_batches(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield _edit_batch(encoder, batch)

    input_df = counts_df.select(
        "doc_id", "text", "tree", F.col(edits).cast(EDITS_SCHEMA).alias("edits")
    )
    return input_df.mapInArrow(
        edit_partition,
        f"{_TOKEN_COUNTS_SCHEMA}, n_tokens_before long, n_encoded_chars long",
    )


@dataclass
class _EditRegion:
    """A contiguous range of affected leaves, with its character span and the edits to apply."""

    leaves: range
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _edit_batch(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = list(map(TokenTree.from_bytes, batch["tree"].to_pylist()))
    regions_per_doc = list(map(_find_edit_regions, trees, batch["edits"].to_pylist()))
    fragments_per_doc = [
        [_splice(text, region.start, region.end, region.edits) for region in regions]
        for text, regions in zip(texts, regions_per_doc)
    ]
    all_fragments = pa.array(
        [fragment for fragments in fragments_per_doc for fragment in fragments],
        pa.large_string(),
    )
    # Let leaves grow to twice their initial size so that most edits avoid a tree rebuild.
    new_leaves = _build_leaves(encoder, all_fragments, 2 * LEAF_SEGMENTS)

    n_tokens_before = [tree.tokens[1] for tree in trees]
    edited_texts = []
    for text, tree, regions in zip(texts, trees, regions_per_doc):
        tree.replace([(region.leaves, next(new_leaves)) for region in regions])
        edited_texts.append(
            _splice(text, 0, len(text), [e for region in regions for e in region.edits])
        )
    n_encoded_chars = [sum(map(len, fragments)) for fragments in fragments_per_doc]
    return (
        _build_counts_batch(
            batch["doc_id"], pa.array(edited_texts, batch["text"].type), trees
        )
        .append_column("n_tokens_before", pa.array(n_tokens_before, pa.int64()))
        .append_column("n_encoded_chars", pa.array(n_encoded_chars, pa.int64()))
    )


def _find_edit_regions(
    tree: TokenTree, edits: list[dict | None] | None
) -> list[_EditRegion]:
    valid_edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    regions, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), tree.chars[1])
        end = min(max(edit["start"] + (edit["length"] or 0), start), tree.chars[1])
        first_leaf, first_start = tree.leaf_at(start - 1)
        last_leaf, last_start = tree.leaf_at(end)
        if not regions or first_leaf > regions[-1].leaves[-1]:
            regions.append(
                _EditRegion(range(first_leaf, first_leaf + 1), first_start, first_start)
            )
        region = regions[-1]
        region.leaves = range(region.leaves.start, last_leaf + 1)
        region.end = last_start + tree.chars[last_leaf]
        region.edits.append((start, end, edit["replacement"] or ""))
    return regions


def _splice(text: str, start: int, end: int, edits: list[tuple[int, int, str]]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _build_leaves(
    encoder: Encoder, texts: pa.Array, leaf_segments: int
) -> Iterator[Leaves]:
    """Yield each text's character and token counts per leaf of up to `leaf_segments` segments."""
    encoded = encoder.encode(texts)
    n_leaves = -(-np.diff(encoded.first_segments) // leaf_segments)
    text_starts = np.repeat(encoded.first_segments[:-1], n_leaves)
    leaf_bounds = np.append(
        text_starts + leaf_segments * arrays.concat_ranges(0, n_leaves),
        encoded.first_segments[-1],
    )
    continuation_offsets = np.flatnonzero(encoded.data & 0xC0 == 0x80)
    byte_bounds = encoded.byte_bounds[leaf_bounds]
    char_counts = np.diff(
        byte_bounds - np.searchsorted(continuation_offsets, byte_bounds)
    ).tolist()
    token_counts = np.diff(encoded.id_bounds[leaf_bounds]).tolist()
    for start, end in pairwise(arrays.counts_to_bounds(n_leaves).tolist()):
        yield char_counts[start:end], token_counts[start:end]


def _build_counts_batch(
    doc_ids: pa.Array, texts: pa.Array, trees: list[TokenTree]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            "tree": pa.array([tree.to_bytes() for tree in trees], pa.binary()),
        }
    )
