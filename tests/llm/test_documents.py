"""Tests for filtering documents by keep/drop decisions and the text shuffles this requires."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents
from uptake.llm.documents import KEY, document_key, select_kept_documents
from uptake.session import session_settings
from uptake.workspace import stored

ROWS = [(doc_id, f"text {doc_id}", "en", "a") for doc_id in range(12)]


@pytest.mark.parametrize(
    ("repeated", "broadcast_rows", "text_shuffles"),
    [([], 100, 0), ([], 0, 1), (ROWS[:2] * 3, 100, 1), (ROWS[:2] * 3, 0, 1)],
)
def test_shuffles_text_at_most_once_and_aggregates_only_for_duplicate_rows(
    spark, monkeypatch, repeated, broadcast_rows, text_shuffles
):
    monkeypatch.setattr("uptake.llm.documents.BROADCAST_ROWS", broadcast_rows)
    docs = stored(documents(spark, ROWS + repeated))
    flagged_df = docs.select(*document_key(), (F.col("doc_id") % 3 > 0).alias("kept"))
    decisions_df = flagged_df.groupBy(*KEY, "kept").agg(F.count("*").alias("rows"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = select_kept_documents(docs, decisions_df)
        plan = get_physical_plan(filtered_df)
        assert_same_rows(filtered_df, [row for row in ROWS if row[0] % 3])

    key_shuffles = 0 if broadcast_rows else 1
    assert (
        len(re.findall("Exchange hashpartitioning", plan))
        == text_shuffles + key_shuffles
    )
    assert ("Aggregate" in plan) == bool(repeated)
