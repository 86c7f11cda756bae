"""End-to-end pipeline tests on a corpus with known data quality issues."""

import pytest

import corpus_pipeline
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from uptake.sources.tables import write_table
from uptake.workspace import stored

CLEAN_ROWS = [
    (n, generate_text(n, 150), "en", "big" if n < 340 else "small")
    for n in range(100, 400)
]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 150).replace(" ", "### "), "en", "big")
    for n in range(400, 440)
]
DUPLICATE_ROWS = [
    (500, CLEAN_ROWS[0][1], "en", "big"),
    (501, CLEAN_ROWS[1][1].replace(", ", ",  "), "en", "big"),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_ROWS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_ROWS[::2]
    ]
    write_table(
        create_df(spark, "doc_id bigint, quality int", *labels), str(tmp_path), "labels"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs = with_conflicting_columns(
        documents(
            spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS
        )
    )
    columns = docs.columns
    remaining_ids = {row[0] for row in CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, folder))
        dropped_ids[name] = remaining_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }
        remaining_ids -= dropped_ids[name]

    assert dropped_ids["quality_classifier"] == {row[0] for row in LOW_QUALITY_ROWS}
    assert (dropped_ids["exact_dedup"], dropped_ids["simhash_near_dedup"]) == (
        {100},
        {501},
    )
    dropped_from_big = {
        doc_id for doc_id in dropped_ids["mix_sources"] if not 340 <= doc_id < 400
    }
    assert (
        30 < len(dropped_from_big) < 120
        and len(dropped_ids["mix_sources"] - dropped_from_big) < 10
    )
    assert dropped_ids["packing"] == set()


def test_empty_input_produces_empty_output(spark, folder):
    write_table(documents(spark, []), folder, "documents")
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.collect() == [] and "sequence_id" in pieces.columns
