import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.llm import jobs
from groundstop.llm.license_rules import BASE_RULES, RULES, Rule
from groundstop.llm.licenses import scan_licenses, flag_suppressed_detections
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    make_corpus_df,
    read_stored_rows,
)
from tests.support import assert_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Photo: CC BY-SA, text: CC-BY": ["cc-by", "cc-by-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "under the GNU Lesser\n * General Public License": ["lgpl"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Dual: MIT License or Mozilla Public License, v. 2.0": ["mit", "mpl-2.0"],
    "TOUS DROITS RÉSERVÉS": ["proprietary"],
    "Er kam mit Apache zum Permit License Office; submit licenses by fax, cc me.": [],
}


def test_notices_get_their_most_specific_labels(spark):
    scanned_df = scan_licenses(make_corpus_df(spark, enumerate(NOTICES)))
    assert_rows(
        scanned_df.select("doc_id", "labels"), list(enumerate(NOTICES.values()))
    )


def test_report_counts_every_base_phrase(spark, data_dir, tmp_path):
    rows = [
        *read_stored_rows(data_dir),
        *EDGE_CASE_ROWS,
        *enumerate([*NOTICES, "cc by cc by"], 10**6),
    ]
    make_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matches = {
            start: rule.label
            for rule, phrase in (
                (rule, rule.pattern.encode().split()) for rule in BASE_RULES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *offset_range,
                ",".join(sorted({*matches.values()})),
            )
        )
    report = jobs.license_report(spark, str(tmp_path)).toArrow()
    assert_rows(report.drop_columns(["labels", "score"]), expected)
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_handles_empty_table_and_empty_rule_set(spark):
    assert scan_licenses(make_corpus_df(spark, [])).count() == 0
    assert_rows(
        scan_licenses(make_corpus_df(spark, [(1, "MIT License")]), ()),
        [(1, 2, [], [], 0.0)],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.data())
@pytest.mark.parametrize("priority", sorted({rule.priority for rule in RULES}))
@pytest.mark.parametrize("part", range(4))
def test_keyword_prefilter_has_no_false_negatives(priority, part, data):
    for rule in [rule for rule in RULES if rule.priority == priority][part::4]:
        match = data.draw(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        assert set(rule.keywords.split()) <= set(match.split(" ")), rule


def test_overlaps_resolve_by_priority_then_containment_then_order():
    assert flag_suppressed_detections([(60, 0, 9), (80, 8, 10)]) == [True, False]
    tied_detections = [(60, 1, 3), (60, 0, 4), (60, 0, 4), (60, 3, 6)]
    assert flag_suppressed_detections(tied_detections) == [True, False, True, False]
    assert flag_suppressed_detections([(30, 0, 2), (60, 1, 4), (80, 3, 6)]) == [
        False,
        True,
        False,
    ]


def test_rule_requires_a_keyword():
    with pytest.raises(ValueError, match="needs a keyword"):
        Rule("any", " ", "any license", 50)
