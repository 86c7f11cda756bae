"""Tests for the suffix automaton and licence scanner. Copyright holders and edits are fictional."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_intact,
    create_edge_case_documents,
    generate_text,
)
from uptake.llm.licences import (
    LICENCE_NAMES,
    LicenceScanner,
    load_bundled_templates,
    scan_licences,
)
from uptake.llm.queries import licence_scan
from uptake.llm.suffix_automaton import SuffixAutomaton

DEFAULT_SCANNER = LicenceScanner()
MIT_TEXT = max(
    (text for label, text in load_bundled_templates() if label == "mit"), key=len
)


def brute_force_mentions(text):
    """Return word count, mention count, first and last mention offsets, and labels by brute force."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = [
        (start, label)
        for start in range(len(words))
        for label, name in LICENCE_NAMES
        if words[start : start + len(name.split())] == name.lower().split()
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_and_positions_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    actual = {
        (end, *position): size
        for end, state, length in automaton.matching_statistics(text)
        for position, size in automaton.places(state, length, 1).items()
    }
    assert actual == {
        (end, template_index, template_end): size
        for end in range(len(text) + 1)
        for template_index, template in enumerate(templates)
        for template_end in range(len(template) + 1)
        for size in range(1, min(end, template_end) + 1)
        if text[end - size : end] == template[template_end - size : template_end]
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("GNU general public License Apache mit CC by - _ é ,".split())
    )
)
def test_mentions_match_brute_force(words):
    text = " ".join(words)
    assert DEFAULT_SCANNER.scan(text.encode())[:5] == brute_force_mentions(text)


@pytest.mark.parametrize(
    ("label", "text"), load_bundled_templates(), ids=lambda value: value[:12]
)
def test_distinguishes_embedded_template_from_similar_licences(label, text):
    *_, score, spans = DEFAULT_SCANNER.scan(
        f"{generate_text(1, 50)}\n{text}\n{generate_text(2, 50)}".encode()
    )
    assert score == 1 and spans == [
        (label, 50, 50 + brute_force_mentions(text)[0], 1.0)
    ]


def test_matches_are_chained_across_edits_but_not_out_of_order_or_far_apart():
    edited = MIT_TEXT.replace("any person", "anybody at Example Ltd").replace(
        "merge, publish,", ""
    )
    *_, labels, score, spans = DEFAULT_SCANNER.scan(
        f"{edited} {generate_text(1, 9)} {edited}".encode()
    )
    assert labels == ["mit"] and 0.9 < score < 1 and len(spans) == 2

    lines = MIT_TEXT.splitlines()
    for fragmented in (
        " ".join(reversed(lines)),
        f" {generate_text(1, 45)} ".join(lines),
    ):
        *_, labels, score, spans = DEFAULT_SCANNER.scan(fragmented.encode())
        assert labels == spans == [] and 0 < score < 0.4


@pytest.mark.parametrize("label", ["agpl", "gpl", "lgpl"])
def test_labels_grant_without_warranty_paragraph(label):
    notice = max(
        (
            text
            for template_label, text in load_bundled_templates()
            if template_label == label
        ),
        key=len,
    )
    grant = notice.split("\n\n")[0]
    *_, labels, _, spans = DEFAULT_SCANNER.scan(
        f"{generate_text(1, 50)} {grant} {generate_text(2, 50)}".encode()
    )
    num_words = brute_force_mentions(grant)[0]
    assert labels == [label] and spans == [
        (label, 50, 50 + num_words, num_words / brute_force_mentions(notice)[0])
    ]


@pytest.mark.parametrize(("words", "labels"), [(24, []), (25, ["mit"])])
def test_labels_long_excerpt_without_licence_name(words, labels):
    assert (
        DEFAULT_SCANNER.scan(" ".join(MIT_TEXT.split()[:words]).encode())[5] == labels
    )


@pytest.mark.parametrize(
    ("name", "label"),
    [
        ("GNU Affero General Public", "agpl"),
        ("GNU Lesser General Public", "lgpl"),
        ("Creative Commons Attribution 3.0 Unported", "cc-by"),
        ("Creative Commons Attribution-Share Alike 3.0 Unported", "cc-by-sa"),
        ("Creative Commons Attribution-NonCommercial 2.5 Generic", "cc-by-nc"),
        ("Creative Commons Attribution-NoDerivs 3.0 Unported", "cc-by-nd"),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported",
            "cc-by-nc-sa",
        ),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 2.0 Generic",
            "cc-by-nc-nd",
        ),
    ],
)
def test_labels_full_licence_names_regardless_of_version(name, label):
    for prefix in ("This work is licensed under a", "See the"):
        assert DEFAULT_SCANNER.scan(f"{prefix} {name} License".encode())[5] == [label]


def test_scans_repeated_notices_in_linear_time():
    findings = DEFAULT_SCANNER.scan(b"Licensed under CC BY-NC 4.0. " * 20_000)
    assert findings[1] == len(findings[-1]) == 20_000 and findings[5] == [
        "cc-by",
        "cc-by-nc",
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    rows = scan_licences(docs).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.first_mention, row.labels, row.score)
            for row in rows
        ],
        [
            (doc_id, brute_force_mentions(text)[0], None, [], 0.0)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert_other_columns_intact(rows, replaced=["labels", "spans"])
    assert scan_licences(docs.limit(0)).collect() == []


def test_sample_is_scanned_once_and_labels_include_mentions(spark, sample):
    scanned_df = licence_scan(spark, sample)
    assert get_physical_plan(scanned_df).count("licence_findings(") == 1
    rows_by_id = {row.doc_id: row for row in scanned_df.collect()}
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        *mention_stats, labels = brute_force_mentions(doc["text"])
        row = rows_by_id[doc["doc_id"]]
        assert row[1:6] == (*mention_stats, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
