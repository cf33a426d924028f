"""Test encoding, incremental token counting and packing against full-text tokenization."""

import os
from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from groundstop.errors import MissingInputError
from groundstop.llm import jobs
from groundstop.llm.encoding import Encoder, broadcast_tokenizer
from groundstop.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from groundstop.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from groundstop.llm.plain_words import LETTERS, PlainWordEncoder
from groundstop.llm.token_counts import (
    EDITS_SCHEMA,
    TokenTree,
    apply_edits,
    count_tokens,
)
from groundstop.session import create_small_dataframe, stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_corpus_df,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows, assert_same_table, sorted_rows

TOKENIZERS = (COUNTING_TOKENIZER, PACKING_TOKENIZER)
FRAGMENTS = (
    *" \n\t.,'!é1Σà日🙂́  　\x85\x1c",
    " ",
    "  ",
    "the",
    "It",
    "'s",
    "ll",
    "<|endoftext|>",
)


@cache
def encoder_for(name: str) -> Encoder:
    return Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))


def encode_full_text(name: str, text: str | None) -> list[int]:
    return encoder_for(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder_for(name).encode(pa.array(texts, pa.string()))
    bounds = pairwise(encoded.id_bounds[encoded.first_segments])
    assert [encoded.ids[a:b].tolist() for a, b in bounds] == [
        encode_full_text(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_plain_word_encoder_matches_tokenizer(name):
    rng = Random(17)
    tokenizer = encoder_for(name).tokenizer
    words = [
        rng.choice(("", " ", "\n"))
        + "".join(rng.choices(letters, k=rng.randint(1, 32)))
        for letters in (LETTERS, "aeinrst", "a", "abé") * 1000
    ]
    encoder = PlainWordEncoder(tokenizer, tokenizer.to_str())
    assert all(encoder.accepts(pa.array(words)).to_pylist())
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(words)).to_pylist()
    ]
    assert actual == [encode_full_text(name, word) for word in words]


def test_rejects_missing_and_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no tokenizer"):
        broadcast_tokenizer(spark, "absent.json")
    tokenizer = Tokenizer.from_str(encoder_for(COUNTING_TOKENIZER).tokenizer.to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixing.json")
    with pytest.raises(ValueError, match="pre-tokenizer"):
        broadcast_tokenizer(spark, f"{tmp_path}/prefixing.json")


def apply_token_edits(spark, counts_df, edits: dict, name: str = COUNTING_TOKENIZER):
    edits_df = create_small_dataframe(
        spark, edits.items(), f"doc_id long, edits {EDITS_SCHEMA}"
    )
    return stage(apply_edits(counts_df.join(edits_df, "doc_id", "left"), name))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_counting_handles_edge_cases(spark, rows):
    counts_df = apply_token_edits(
        spark, count_tokens(make_corpus_df(spark, rows), COUNTING_TOKENIZER), {}
    )
    expected = [
        (i, text or "", len(encode_full_text(COUNTING_TOKENIZER, text)), 0)
        for i, text in rows
    ]
    assert_rows(
        counts_df.select("doc_id", "text", "n_tokens", "n_encoded_chars"), expected
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_remain_exact_after_repeated_edits(spark, name):
    rng = Random(14)

    def random_fragments(*sizes: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(sizes)))

    texts = {doc_id: random_fragments(0, 5, 300, 2000) for doc_id in range(120)}
    counts_df = count_tokens(make_corpus_df(spark, texts.items()), name)
    for _ in range(3):
        edits = {}
        for doc_id, text in texts.items():
            offsets = sorted(
                rng.choices(range(len(text) + 1), k=2 * rng.choice((1, 3, 20)))
            )
            edits[doc_id] = [
                (
                    start,
                    min(end - start, rng.choice((0, 1, 10**6))),
                    random_fragments(0, 1, 2, 600),
                )
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            for start, length, replacement in reversed(edits[doc_id]):
                text = text[:start] + replacement + text[start + length :]
            texts[doc_id] = text
        counts_df = apply_token_edits(spark, counts_df, edits, name)
        expected = [
            (i, text, len(encode_full_text(name, text))) for i, text in texts.items()
        ]
        assert_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)
    for text, tree_bytes in sorted_rows(counts_df, "text", "tree"):
        tree = TokenTree.from_bytes(tree_bytes)
        assert tree.chars[1] == len(text)
        assert all(
            tree.tokens[i] == sum(tree.tokens[2 * i :][:2])
            for i in range(1, len(tree.tokens) // 2)
        )


def test_edits_reencode_only_nearby_text_and_clamp_invalid_ranges(spark):
    long_text = random_text(Random(15), 50_000)
    rows = [(1, long_text), (2, "one two three"), (3, "gone"), (4, None)]
    overlapping = [(-2, 7, "1 "), (3, 4, "2")]
    edits = {
        1: [(100_000, 3, "new")],
        2: [
            (99, 1, "!"),
            None,
            (None, 2, "?"),
            *overlapping,
            (8, None, "+"),
            (9, 1, None),
        ],
        3: [(0, 4, "")],
        4: [(5, -1, "here")],
    }
    counts_df = apply_token_edits(
        spark, count_tokens(make_corpus_df(spark, rows), COUNTING_TOKENIZER), edits
    )
    texts = [f"{long_text[:100_000]}new{long_text[100_003:]}", "1 2 +tree!", "", "here"]
    assert_rows(
        counts_df.select("text", "n_tokens"),
        [(t, len(encode_full_text(COUNTING_TOKENIZER, t))) for t in texts],
    )
    assert max(sorted_rows(counts_df, "n_encoded_chars")) < (400,)


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_choose_cuts_minimizes_cost(steps):
    positions = list(accumulate(gap for gap, _ in steps))
    penalties = [penalty for _, penalty in steps]

    def compute_cost(cuts) -> float:
        return sum(
            (
                6 - (end - start) + penalties[positions.index(end)]
                if end - start <= 6
                else float("inf")
            )
            for start, end in pairwise(cuts)
        )

    candidates = (
        subset
        for n in range(len(positions))
        for subset in combinations(positions[:-1], n)
    )
    cuts = choose_cuts(positions, penalties, 6)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert compute_cost(cuts) == min(
        compute_cost((0, *subset, positions[-1])) for subset in candidates
    )


def test_report_packs_every_token_once_in_order_with_low_padding(spark, data_dir):
    token_ids = {
        i: np.array([*encode_full_text(PACKING_TOKENIZER, t), 1], "<u4")
        for i, t in read_stored_rows(data_dir)
    }
    pieces = jobs.packing_report(spark, data_dir).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    assert pieces == sorted(pieces)
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert (start, offset, doc_tokens) == (
            doc_offsets[doc_id],
            sequence_lengths[sequence_id],
            len(token_ids[doc_id]),
        )
        assert length > 0 and checksum == crc32(
            token_ids[doc_id][start : start + length]
        )
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packing_edge_cases_is_independent_of_partitioning(spark, rows):
    config = PackingConfig(48, run_tokens=100, shard_bytes=200)
    docs_df = make_corpus_df(spark, rows)
    pieces_df = stage(pack_documents(docs_df, PACKING_TOKENIZER, config))
    assert_same_table(
        pack_documents(docs_df.coalesce(1), PACKING_TOKENIZER, config), pieces_df
    )

    sequences = sorted_rows(assemble_sequences(pieces_df, config))
    expected_ids = [
        i
        for text in texts_by_id(rows).values()
        for i in (*encode_full_text(PACKING_TOKENIZER, text), 1)
    ]
    assert (
        b"".join(ids for _, ids, _, _ in sequences)
        == np.array(expected_ids, "<u4").tobytes()
    )
    assert all(
        pad == (0 if n.bit_count() == 1 else 48 - n) for _, _, n, pad in sequences
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, "a b . c d ."), (2, "e f . g h i j . k l m n .")]
    pieces_df = pack_documents(
        make_corpus_df(spark, rows),
        PACKING_TOKENIZER,
        PackingConfig(sequence_tokens=10),
    )
    expected = [(1, 0, 7, 0), (2, 0, 8, 1), (2, 8, 6, 2)]
    assert_rows(pieces_df.select("doc_id", "start", "length", "sequence_id"), expected)
