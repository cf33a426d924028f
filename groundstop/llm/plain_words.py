"""Vectorized BPE encoding of all plain words in a batch.

Rare words miss any cache, so calling the tokenizer once per word dominates the cost. A plain word
is a run of Latin-1 letters preceded by at most one space or line feed. It needs no normalization or
pre-tokenization beyond a fixed character-to-symbol mapping, which is derived from the tokenizer.
"""

from __future__ import annotations

import json
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from groundstop.llm import arrays

LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

_PLAIN_WORD_PATTERN = f"^[ \\n]?[{LETTERS}]{{1,32}}$"
_UNSUPPORTED_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class PlainWordEncoder:
    """Batch BPE encoder for plain words. Accepts no segments if the tokenizer is unsupported."""

    def __init__(self, tokenizer: Tokenizer, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        char_to_symbols = {
            char: "".join(_pre_tokenize(tokenizer, char)) for char in LETTERS + "\n"
        }
        char_to_symbols[" "] = "".join(_pre_tokenize(tokenizer, " a")).removesuffix("a")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = set("".join(char_to_symbols.values()))
        sample = f" {LETTERS}{LETTERS[::-1]}"
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._is_usable = (
            model.get("type") == "BPE"
            and not any(map(model.get, _UNSUPPORTED_BPE_OPTIONS))
            and not any(
                token.content.strip(LETTERS + " \n") == "" for token in added_tokens
            )
            and all(
                symbol in vocabulary and symbol + suffix in vocabulary
                for symbol in symbols
            )
            and _pre_tokenize(tokenizer, sample)
            == ["".join(map(char_to_symbols.get, sample))]
        )
        if not self._is_usable:
            return

        self._spelling = np.full(
            (256, max(map(len, char_to_symbols.values()))), -1, np.int32
        )
        for char, char_symbols in char_to_symbols.items():
            self._spelling[ord(char), : len(char_symbols)] = [
                vocabulary[s] for s in char_symbols
            ]
        self._at_end = np.zeros(self._spelling.max() + 1, np.int32)
        for symbol in symbols:
            self._at_end[vocabulary[symbol]] = vocabulary[symbol + suffix]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        # A line feed is a separate pre-token, so it is never merged.
        pair_to_id = {
            vocabulary[left] << 32 | vocabulary[right]: vocabulary[left + right]
            for left, right in merges
            if left != char_to_symbols["\n"]
        }
        self._pairs_by_rank = pd.Index(
            np.array(list(pair_to_id), np.uint64) * arrays.GOLDEN_RATIO_64
        )
        self._merged = np.array(list(pair_to_id.values()), np.uint64)

    def accepts(self, segments: pa.Array) -> pa.Array:
        return pc.and_(
            pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN), self._is_usable
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return a binary array with each word's token ids packed as uint32 values."""
        if not len(words):
            return pa.array([], pa.binary())
        text = arrays.flatten_bytes(words)[0].tobytes().decode().encode("latin-1")
        padded_symbols = self._spelling.take(np.frombuffer(text, np.uint8), axis=0)
        positions = np.flatnonzero(padded_symbols >= 0)
        symbols = padded_symbols.take(positions)
        n_chars = pc.utf8_length(words).to_numpy()
        bounds = np.searchsorted(
            positions, arrays.counts_to_bounds(n_chars) * padded_symbols.shape[1]
        )
        symbols[bounds[1:] - 1] = self._at_end[symbols[bounds[1:] - 1]]

        ids = self._merge(symbols.astype(np.uint64), bounds)
        valid_idx = np.flatnonzero(ids >= 0)
        return arrays.binary_array(ids[valid_idx], np.searchsorted(valid_idx, bounds))

    def _merge(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return each word's token ids, right-padded with -1.

        Words of equal length are processed as one matrix. Each word merges its leftmost lowest-rank
        pair and moves to the matrix of words one symbol shorter, until no mergeable pair remains.
        """
        ids = np.full(len(symbols), -1, np.int32)
        lengths = np.diff(bounds)
        starts = bounds[:0]
        rows = np.empty((0, lengths.max()), np.uint64)
        for length in range(lengths.max(), 0, -1):
            new_starts = bounds[:-1][lengths == length]
            columns = np.arange(length)
            starts = np.concatenate((starts, new_starts))
            rows = np.concatenate((rows, symbols[new_starts[:, None] + columns]))
            if length == 1:
                break
            pairs = (rows[:, :-1] << 32 | rows[:, 1:]) * arrays.GOLDEN_RATIO_64
            ranks = self._pairs_by_rank.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(rows)), merge_pos]
            done = np.flatnonzero(best_rank < 0)
            active = np.flatnonzero(best_rank >= 0)
            ids[starts[done, None] + columns] = rows[done]
            starts = starts[active]
            rows = rows.take(active, axis=0)
            merge_pos = merge_pos[active]
            rows = np.where(
                columns[:-1] < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = self._merged[best_rank[active]]
        ids[starts] = rows[:, 0]
        return ids


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = normalizer.normalize_str(text) if normalizer else text
    return (
        [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )
