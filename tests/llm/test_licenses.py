"""Tests for licence rule matching and resolution of overlapping matches."""

import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from coursemart.llm import queries
from coursemart.llm.license_rules import RULES, Rule
from coursemart.llm.licenses import scan_licenses
from tests.llm.corpus import create_df, words
from tests.support import assert_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "GNU General Public License, version 3": ["gpl", "gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "This is not licensed under the BSD license.": ["unlicensed"],
    "Copyright (c) 2020. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "A permit license, mit licenses, ÉMIT LICENSE and MİT LİCENSE.": [],
}


def test_finds_base_phrases_at_any_position(spark, corpus, documents):
    if documents:
        documents += [
            *enumerate(NOTICES, 5000),
            (6000, "MIT\nLicense; apache_license " * 20_000),
        ]
    expected = []
    for doc_id, text in documents:
        terms = words(text)
        label_by_offset = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(terms))
            if " ".join(terms[start : start + phrase.count(" ") + 1]) == phrase
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = ",".join(sorted(set(label_by_offset.values())))
        expected.append(
            (doc_id, len(terms), len(label_by_offset), *offset_bounds, labels)
        )
    result = queries.license_findings(spark, corpus(documents=documents))
    assert_rows(
        result, "doc_id n_words n_base first_word last_word base_labels", *expected
    )
    assert [dtype for _, dtype in result.dtypes] == [
        *["bigint"] * 5,
        "string",
        "string",
        "double",
    ]
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_most_specific_rule_determines_label(spark):
    rows = sorted(scan_licenses(create_df(spark, enumerate(NOTICES))).collect())
    assert [row.labels for row in rows] == list(NOTICES.values())


def test_containment_takes_precedence_over_priority(spark):
    patterns = {
        "inner": "b",
        "right": "c d e",
        "left": "a b c",
        "twin": "c d e",
        "apart": "f",
    }
    rules = [
        Rule(label, pattern[0], pattern, 0.5) for label, pattern in patterns.items()
    ]
    (row,) = scan_licenses(create_df(spark, [(1, "a b c d e f b")]), rules).collect()
    assert [
        (match.label, match.start, match.end, match.suppressed)
        for match in row.detections
    ] == [
        ("left", 0, 3, True),
        ("inner", 1, 2, True),
        ("right", 2, 5, False),
        ("twin", 2, 5, True),
        ("apart", 5, 6, False),
        ("inner", 6, 7, False),
    ]


def test_every_rule_passes_its_keyword_prefilter(spark):
    def generate_matching_text(rule: Rule) -> str:
        strategy = st.from_regex(
            re.sub(r"\\S\+?|\.", "x", rule.pattern), fullmatch=True
        )
        return find(
            strategy, bool, settings=settings(phases=[Phase.generate], database=None)
        )

    assert len(RULES) == len({rule.pattern for rule in RULES}) > 250
    for row in scan_licenses(
        create_df(spark, enumerate(map(generate_matching_text, RULES)))
    ).collect():
        assert row.doc_id in [match.priority for match in row.detections], RULES[
            row.doc_id
        ]
