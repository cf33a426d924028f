"""Batch tokenization that encodes each distinct word only once per batch."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from groundstop.errors import MissingInputError, SizeLimitError
from groundstop.llm import arrays
from groundstop.llm.plain_words import LETTERS, PlainWordEncoder

MAX_TOKENIZER_BYTES = 64 << 20

_BLANK, _LETTER, _MARK, _WIDE = range(1, 5)
_MULTIBYTE_LETTERS = [
    int.from_bytes(letter.encode()) for letter in LETTERS if not letter.isascii()
]
# Non-ASCII Unicode whitespace, which pre-tokenizers merge with adjacent whitespace.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
]
_PROBE_TEXT = (
    "It's  a probe, isn't it?\n\n  Yes.  Café 12,345.6... (end), of the\ttext. "
)


class EncodedTexts(NamedTuple):
    """Texts flattened into segments. Bounds `i` and `i + 1` delimit segment `i`'s bytes and ids."""

    data: np.ndarray
    ids: np.ndarray
    byte_bounds: np.ndarray
    id_bounds: np.ndarray
    first_segments: np.ndarray


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file. Relative paths are resolved against TOKENIZER_DIR."""
    path = Path(os.environ.get("TOKENIZER_DIR", "."), tokenizer_file)
    if not path.is_file():
        raise MissingInputError(f"There is no tokenizer at {path}; set TOKENIZER_DIR.")
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise SizeLimitError(f"{path} has more than {MAX_TOKENIZER_BYTES:,} bytes.")
    tokenizer_json = path.read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE_TEXT])).ids.tolist() != expected_ids:
        raise ValueError(
            f"The pre-tokenizer of {path} does not end its pre-tokens with words."
        )
    return spark.sparkContext.broadcast(tokenizer_json)


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Texts are split into segments at guaranteed pre-token boundaries: before whitespace that follows
    a word, and between a letter and punctuation. Each boundary depends only on the two adjacent
    characters, and each segment can be encoded independently.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._plain_words = PlainWordEncoder(self.tokenizer, tokenizer_json)

        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation) - set("".join(added))
        kinds = {
            _BLANK: string.whitespace,
            _LETTER: string.ascii_letters,
            _MARK: punctuation,
        }
        kind_by_byte = {
            ord(char): kind for kind, chars in kinds.items() for char in chars
        }
        self._kinds = bytes(
            kind_by_byte.get(byte, _WIDE * (byte >= 0x80)) for byte in range(256)
        )

    def encode(self, texts: pa.Array) -> EncodedTexts:
        data, offsets = arrays.flatten_bytes(texts)
        byte_bounds = self._segment_bounds(data, offsets)
        segments = arrays.binary_array(data, byte_bounds).dictionary_encode()
        encoded_dictionary = self._packed_ids(segments.dictionary.cast(pa.string()))
        packed, bounds = arrays.flatten_bytes(encoded_dictionary.take(segments.indices))
        first_segments = np.searchsorted(byte_bounds, offsets)
        return EncodedTexts(
            data, packed.view(np.uint32), byte_bounds, bounds // 4, first_segments
        )

    def sentence_enders(self) -> np.ndarray:
        """Return a mask, indexed by id, of tokens that end a sentence with `.`, `?` or `!`."""
        pattern = re.compile(r"[.!?][\"')\]]*(</w>)?$")
        vocabulary = self.tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if pattern.search(token)
            ]
        ] = True
        return mask

    def _segment_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        left, right = kinds[:-1], kinds[1:]
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = (right == _BLANK) & (left != _BLANK) | (right == _MARK) & (
            left == _LETTER
        )
        ends = np.flatnonzero((left == _WIDE) & ((right == _BLANK) | (right == _MARK)))
        suffix = sum(
            data.take(ends - n, mode="clip").astype(np.int32) << 8 * n for n in range(3)
        )
        is_space = np.isin(suffix, _MULTIBYTE_SPACES) | np.isin(
            suffix & 0xFFFF, _MULTIBYTE_SPACES
        )
        split_mask[ends + 1] = (right[ends] == _BLANK) & ~is_space | np.isin(
            suffix & 0xFFFF, _MULTIBYTE_LETTERS
        )
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        is_plain = self._plain_words.accepts(segments).to_numpy(False)
        fallback = self._by_tokenizer(segments.filter(~is_plain).to_pylist())
        packed = pa.concat_arrays(
            [fallback, self._plain_words.encode(segments.filter(is_plain))]
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain) + len(fallback), np.cumsum(~is_plain)
            )
            - 1
        )
        return packed.take(indices).cast(pa.large_binary())

    def _by_tokenizer(self, segments: Sequence[str]) -> pa.Array:
        packed = [
            array("I", encoding.ids).tobytes()
            for batch in batched(segments, 1024)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(packed, pa.binary())
