import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.llm import arrays, jobs
from groundstop.llm.suffix_arrays import SamplingConfig
from groundstop.llm.suffix_dedup import (
    remove_repeated_substrings,
    remove_repeats_from_batch,
)
from groundstop.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_corpus_df,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows, session_options, stopped_before_writing


def deduplicate_by_brute_force(rows, window: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return results


def summarize_removals(deduped_df):
    return deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )


def test_report_matches_brute_force(spark, data_dir):
    expected = [
        (*row[:-1], sha256(row[-1]).hexdigest())
        for row in deduplicate_by_brute_force(read_stored_rows(data_dir))
    ]
    assert_rows(jobs.repeated_substring_report(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, "short")], []], ids=["odd", "short", "empty"]
)
def test_handles_edge_cases(spark, rows):
    assert_rows(
        summarize_removals(remove_repeated_substrings(make_corpus_df(spark, rows))),
        deduplicate_by_brute_force(rows),
    )


def test_splitting_skewed_prefixes_preserves_all_matches(spark):
    rng = Random(8)
    rows = [
        (i, "".join(rng.choices("ab\0", (6, 3, 1), k=rng.randrange(90))))
        for i in range(150)
    ]
    deduped_df = remove_repeated_substrings(
        make_corpus_df(spark, rows), SamplingConfig(14, 3), 4, cell_suffixes=40
    )
    assert_rows(summarize_removals(deduped_df), deduplicate_by_brute_force(rows, 14))


def test_levels_merge_like_a_binary_counter_and_recover_from_interruption(
    spark, tmp_path
):
    rng, sampling = Random(9), SamplingConfig(20, 8)
    rows = [(i, random_text(rng, 40, vocabulary=3)) for i in range(50)]
    docs_df = make_corpus_df(spark, rows)
    level_sizes = []

    def add_batch(batch_id: int) -> SuffixIndex:
        index = SuffixIndex(spark, str(tmp_path), 5, sampling)
        index.add(f"day {batch_id}", docs_df.filter(f"doc_id div 10 = {batch_id}"))
        return index

    for batch_id in (0, 1, 1, 2, 3, 4):
        if batch_id == 3:
            with stopped_before_writing("manifest-4.json"):
                add_batch(batch_id)
        level_sizes.append(add_batch(batch_id).level_sizes)
    assert level_sizes == [[1], [2], [2], [2, 1], [4], [4, 1]]

    latest_df = remove_repeats_from_batch(
        add_batch(4), "day 4", docs_df.filter("doc_id >= 40"), docs_df
    )
    assert_rows(
        summarize_removals(latest_df), deduplicate_by_brute_force(rows, 20)[40:]
    )


def test_merged_levels_are_written_once_per_batch(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path), 2)
    rng = Random(10)
    for batch_id in range(2):
        index.add(
            f"day {batch_id}", make_corpus_df(spark, [(batch_id, random_text(rng, 80))])
        )
    assert index.level_sizes == [2]
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == 2


def test_text_shuffle_is_reused_for_comparison_and_removal(spark, tmp_path):
    rows = list(enumerate([random_text(Random(11), 80)] * 20))
    make_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents")
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        summary_df = summarize_removals(
            remove_repeated_substrings(spark.read.parquet(f"{tmp_path}/documents"))
        )
        assert_rows(summary_df, deduplicate_by_brute_force(rows))
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", plan)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), max_size=5), st.integers(1, 9)
)
def test_each_window_has_one_content_defined_anchor(texts, prefix_bytes):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = arrays.counts_to_bounds(list(map(len, texts)))
    windows, lead_by_content = [], {}
    for entries in SamplingConfig(9, prefix_bytes).suffixes(
        np.arange(len(texts)), data, offsets
    ):
        for prefix, row, anchor, min_lead, max_lead in entries.tolist():
            assert texts[row][anchor:].startswith(prefix)
            for lead in range(min_lead, max_lead + 1):
                windows.append((row, anchor - lead))
                assert (
                    lead_by_content.setdefault(texts[row][anchor - lead :][:9], lead)
                    == lead
                )
    assert sorted(windows) == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 8)
    ]
