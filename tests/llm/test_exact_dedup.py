"""Tests for exact deduplication based on block IDs."""

import re
from itertools import product

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_named_sql,
    assert_other_columns_intact,
    documents,
    create_edge_case_documents,
)
from uptake.llm import exact_dedup
from uptake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    compute_text_identities,
)
from uptake.llm.queries import exact_copy_groups
from uptake.session import session_settings
from uptake.sources.tables import read_table
from uptake.workspace import stored

ALL_SHORT_TEXTS = [
    "".join(chars) for size in range(9) for chars in product("a\0", repeat=size)
]


def test_distinct_texts_get_unique_identities_despite_hash_collisions(
    spark, monkeypatch
):
    # Use only two hash buckets so that nearly all blocks and pairs collide.
    monkeypatch.setattr(
        exact_dedup, "_bucket", lambda: F.pmod(F.xxhash64("value"), F.lit(2))
    )
    texts = ALL_SHORT_TEXTS * 2
    rows = compute_text_identities(
        documents(spark, enumerate(texts)), block_bytes=2
    ).collect()
    text_identities = {(texts[row.doc_id], row.identity) for row in rows}
    assert len(rows) == len(texts)
    assert (
        len(text_identities)
        == len({identity for _, identity in text_identities})
        == len(ALL_SHORT_TEXTS)
    )


def test_skewed_input_has_balanced_partitions_no_python_udfs_and_stable_identities(
    spark, monkeypatch
):
    stored_dfs = []
    monkeypatch.setattr(
        exact_dedup, "stored", lambda df, **_: stored_dfs.append(df) or stored(df)
    )
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'same old text', left(sha1(string(id)), 13)) AS text",
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_table_conf):
        identities = compute_text_identities(docs, block_bytes=8)
        for stored_df in stored_dfs:
            assert not re.search("Python|Arrow", get_physical_plan(stored_df))
            partition_sizes = (
                stored_df.groupBy(F.spark_partition_id()).agg(F.count("name")).collect()
            )
            assert (
                max(size for _, size in partition_sizes)
                < sum(size for _, size in partition_sizes) / 4
            )
    subset_identities = compute_text_identities(
        docs.filter("doc_id < 5"), block_bytes=8
    )
    assert_same_rows(identities.filter("doc_id < 5"), subset_identities)


def test_handles_edge_cases_and_empty_input(spark):
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [row[0] for row in EDGE_CASE_ROWS if (row[1] or "") == (text or "")]
        keep_id = max(set(ids) - {None}, default=None)
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id))
    docs = create_edge_case_documents(spark)
    rows = mark_exact_duplicates(docs).collect()
    actual = [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in rows]
    assert_same_rows(actual, expected)
    assert_other_columns_intact(rows, replaced=["kept"])

    deduped_df = drop_exact_duplicates(docs, block_bytes=100_000)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), {row[:2] for row in rows if row.kept}
    )
    assert drop_exact_duplicates(docs.limit(0)).collect() == []


def test_sample_duplicate_groups_match_sql(spark, sample):
    docs = read_table(spark, sample, "documents")
    assert_matches_named_sql(
        exact_copy_groups(spark, sample), "exact_copy_groups", documents=docs
    )
