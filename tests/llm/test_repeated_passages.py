"""Tests for suffix arrays and passage deduplication against brute-force implementations."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_other_columns_intact,
    documents,
    create_edge_case_documents,
    generate_text,
)
from uptake.llm.queries import repeated_passages
from uptake.llm.repeated_passages import remove_repeated_passages
from uptake.llm.stretches import Excerpt, split_into_stretches
from uptake.llm.suffix_arrays import build_suffix_arrays
from uptake.session import session_settings

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=50).map(bytes)


def brute_force_dedup(rows, window_size):
    """Return the document ID, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            (run[0], run[-1] + 1) for run in removed_runs
        ], kept_bytes
    return [(row[0], *results[row[:2]]) for row in rows]


def assert_matches_brute_force(result_rows, input_rows, window_size):
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), row.kept_bytes) for row in result_rows
    ]
    assert_same_rows(actual, brute_force_dedup(input_rows, window_size))


@settings(deadline=None, max_examples=200)
@given(st.lists(small_alphabet_bytes | st.binary(max_size=30), min_size=1, max_size=5))
def test_suffix_arrays_equal_sorted_suffixes(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + offset
            for offset in sorted(range(len(text)), key=lambda n: text[n:])
        ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array(list(map(len, texts)))
    assert build_suffix_arrays(data, sizes).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 40), st.integers(1, 40)
)
def test_split_covers_each_window_once_and_equal_windows_share_anchor(
    texts, window_size, ngram_size
):
    excerpts = [Excerpt(doc_id, 0, 0, text) for doc_id, text in enumerate(texts)]
    occurrences, anchors = [], {}
    for batch in split_into_stretches(
        excerpts, window_size, min(ngram_size, window_size), with_bytes=True
    ):
        for row in batch.to_pylist():
            windows = [
                row["data"][offset : offset + window_size]
                for offset in range(row["windows"])
            ]
            assert len(row["data"]) < 3 * window_size and (
                row["recurs"] or len(set(windows)) == len(windows)
            )
            assert all(
                anchors.setdefault(window, row["anchor"]) == row["anchor"]
                for window in windows
            )
            occurrences += [
                (row["id"], row["start"] + offset, window)
                for offset, window in enumerate(windows)
            ]
    assert occurrences == [
        (doc_id, start, text[start : start + window_size])
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


@pytest.mark.parametrize(
    "bucket_stretches", [3, 1_000], ids=["split buckets", "whole buckets"]
)
def test_small_alphabet_texts_match_brute_force(spark, bucket_stretches):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("abé", k=rng.randint(0, 400)))) for n in range(60)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result_rows = remove_repeated_passages(
            documents(spark, rows), 16, bucket_stretches
        ).collect()
    assert_matches_brute_force(result_rows, rows, 16)
    assert sum(len(row.spans) for row in result_rows) > 50


def test_keeps_first_occurrence_and_ignores_repeats_under_100_bytes(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 60)[:99]
    rows = [
        (n, f"{generate_text(n + 10, 20)} {passage} {generate_text(n + 500, 20)}")
        for n in range(200)
    ]
    rows += [
        (200, f"<{short_passage}>"),
        (201, f"[{short_passage}]"),
        (202, f"({short_passage}>"),
    ]
    result_rows = remove_repeated_passages(documents(spark, rows)).collect()
    assert_matches_brute_force(result_rows, rows, 100)
    text_by_id = {row.doc_id: row.kept_text for row in result_rows}
    assert [doc_id for doc_id, text in text_by_id.items() if passage in text] == [0]
    assert (text_by_id[201], text_by_id[202]) == (f"[{short_passage}]", "(")


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    result_rows = remove_repeated_passages(docs).collect()
    assert_matches_brute_force(result_rows, EDGE_CASE_ROWS, 100)
    assert_other_columns_intact(result_rows, replaced=["spans"])
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_sample_digests_match_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(
        [tuple(doc.values()) for doc in docs], 100
    ):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, num_removed + len(kept_bytes), num_removed, len(spans), digest)
        )
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
