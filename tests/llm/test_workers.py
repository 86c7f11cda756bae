"""Tests for the size of Arrow text batches sent to Python workers."""

import pyarrow as pa

from uptake.llm.workers import (
    BATCH_BYTES_SETTING,
    TEXT_BATCH_BYTES,
    materialize_text_step,
)


def test_limits_batch_size_without_splitting_texts_and_restores_session_config(spark):
    def compute_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    original_setting = spark.conf.get(BATCH_BYTES_SETTING)
    length_expr = f"if(id = 0, {2 * TEXT_BATCH_BYTES}, 100000)"
    texts_df = spark.range(0, 201, 1, 1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    sizes_df = materialize_text_step(
        texts_df.mapInArrow(compute_batch_sizes, "size long")
    )
    *other_sizes, max_size = sorted(row.size for row in sizes_df.collect())

    assert max_size == 2 * TEXT_BATCH_BYTES
    assert (
        sum(other_sizes) == 200 * 100_000
        and max(other_sizes) <= TEXT_BATCH_BYTES + 100_000
    )
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_setting
