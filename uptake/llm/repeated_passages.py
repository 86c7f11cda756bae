"""Exact substring deduplication across a corpus using suffix arrays.

A corpus-wide suffix array is too large for one task. Identical windows have the same anchor, or
minimizer (see `stretches`), so the corpus can be bucketed by anchor and each bucket sorted
independently:

1. Count the anchors, without their text. If an anchor occurs once, its windows are unique.
2. Read the remaining stretches and deduplicate them, keeping the earliest. This reduces any
   number of duplicates to one row before the shuffle.
3. Build a suffix array per bucket. Identical windows are adjacent in it, and the earliest is the
   first occurrence. Oversized buckets, such as those at the boundary of a common passage, are
   first split again using longer n-grams as anchors.
4. Remove from each document the bytes of all windows that are not first occurrences.

Hashes are used only for bucketing. Windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm import stretches
from uptake.llm.arrays import changes, concat_ranges, find_runs
from uptake.llm.documents import (
    KEY,
    document_key,
    iter_values,
    temp_column_names,
    text_bytes,
    join_results,
)
from uptake.llm.stretches import Excerpt, split_into_stretches, iter_excerpts
from uptake.llm.suffix_arrays import build_suffix_arrays
from uptake.operators.reshape import union_all
from uptake.operators.skew import left_join_lookup
from uptake.workspace import stored

# Columns that identify a run of consecutive windows in one document.
RUN_COLUMNS = (*KEY, "start", "windows")
RUN_SCHEMA = "id long, variant long, start int, windows int"
# Approximate number of stretches per vectorized suffix sort.
SORT_BATCH_SIZE = 2_500


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, max_bucket_size: int = 16
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, where
    the occurrences may overlap. Substrings are matched on the original input and never span
    documents. Every row is returned with `spans`, the maximal removed byte ranges, and the
    remaining content as `kept_bytes` and `kept_text`. In `kept_text`, a partially removed character
    becomes U+FFFD. Nothing is removed from texts that are null or shorter than `length`. Duplicate
    rows count as one document and are not matched against each other.

    Buckets with more than `max_bucket_size` distinct stretches are split further, down to one per
    distinct window if necessary. This bounds the work per task and does not affect the result.
    """
    if length < 1:
        raise ValueError("a passage has at least one byte")
    ngram_sizes = sorted({max(length // 3, 1), max(length * 4 // 5, 1), length})
    texts = docs.select(
        *document_key(), F.lit(0).alias("start"), text_bytes().alias("data")
    )
    unique_runs = _materialize_step(
        _group_runs_by_document(
            _filter_unique_anchors(_split_into_stretches(texts, length, ngram_sizes[0]))
        )
    )
    candidates = _materialize_step(
        texts.join(unique_runs, list(KEY), "left").mapInArrow(
            partial(_extract_candidate_excerpts, length), texts.schema
        )
    )

    runs_per_pass = []
    for ngram_size in ngram_sizes:
        distinct_stretches = _materialize_step(
            _deduplicate_stretches(
                _split_into_stretches(candidates, length, ngram_size, with_bytes=True)
            )
        )
        bucket_sizes = distinct_stretches.groupBy("anchor").count()
        oversized_buckets = _materialize_step(
            bucket_sizes.filter(
                (F.col("count") > max_bucket_size) & (ngram_size < length)
            )
        )
        with_counts = left_join_lookup(
            distinct_stretches, oversized_buckets, "anchor", spread_by="data"
        )
        runs_per_pass.append(
            _find_first_occurrences(with_counts.filter(F.isnull("count")).drop("count"))
        )
        if oversized_buckets.isEmpty():
            break
        candidates = with_counts.dropna(subset="count")
    first_runs = _materialize_step(_group_runs_by_document(union_all(runs_per_pass)))

    [temp_col] = temp_column_names(docs, "new")
    all_runs = (
        unique_runs.union(first_runs)
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_list("new")).alias(temp_col))
    )
    deduplicated = join_results(docs, all_runs).withColumn(
        temp_col, _remove_duplicate_spans(F.col(temp_col), length)
    )
    kept_bytes = F.col(temp_col)["kept"]
    return deduplicated.withColumns(
        {
            "spans": F.col(temp_col)["spans"],
            "kept_bytes": kept_bytes,
            "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
        }
    ).drop(temp_col)


def _materialize_step(df: DataFrame) -> DataFrame:
    """Materialize a step and free its roughly corpus-sized shuffle data before the next step."""
    return stored(df, free_shuffles=True)


def _split_into_stretches(
    excerpts: DataFrame, length: int, ngram_size: int, with_bytes: bool = False
) -> DataFrame:
    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return split_into_stretches(
            iter_excerpts(batches), length, ngram_size, with_bytes
        )

    schema = f"{stretches.SCHEMA}, data binary" if with_bytes else stretches.SCHEMA
    return excerpts.select(*Excerpt._fields).mapInArrow(split_partition, schema)


def _filter_unique_anchors(df: DataFrame) -> DataFrame:
    occurrences = F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("times")
    anchor_counts = df.groupBy("anchor").agg(
        occurrences, *[F.min(name).alias(name) for name in RUN_COLUMNS]
    )
    return anchor_counts.filter(F.col("times") == 1)


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's first-occurrence runs in `new` as packed (start, windows) longs."""
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")
    # Each task has few runs per document, so map-side aggregation would not reduce the shuffle.
    repartitioned = runs.select(*KEY, packed.alias("run")).repartition(*KEY)
    return repartitioned.groupBy(*KEY).agg(F.collect_list("run").alias("new"))


def _complement_runs(runs: pa.ListScalar, n_windows: int) -> list[tuple[int, int]]:
    """Return the half-open ranges of a document's windows that are not covered by `runs`."""
    packed = np.sort(runs.values.to_numpy()) if runs.is_valid else np.empty(0, np.int64)
    starts = np.concatenate([[0], (packed >> 32) + (packed & 0xFFFFFFFF)])
    ends = np.concatenate([packed >> 32, [n_windows]])
    non_empty = starts < ends
    return list(zip(starts[non_empty].tolist(), ends[non_empty].tolist()))


def _extract_candidate_excerpts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts of each full text that cover windows not yet known to be unique."""
    for batch in batches:
        excerpts = [
            text._replace(
                start=start, data=text.data[start : end + length - 1]
            )._asdict()
            for text, unique_runs in zip(iter_excerpts([batch]), batch["new"])
            for start, end in _complement_runs(unique_runs, len(text.data) - length + 1)
        ]
        yield pa.RecordBatch.from_pylist(excerpts, batch.select(Excerpt._fields).schema)


def _deduplicate_stretches(df: DataFrame) -> DataFrame:
    dedup_keys = ["anchor", "data", "windows", "recurs"]
    earliest = df.groupBy(dedup_keys).agg(F.min(F.struct(*KEY, "start")).alias("place"))
    return earliest.select(*dedup_keys, "place.*")


def _find_first_occurrences(distinct_stretches: DataFrame) -> DataFrame:
    """Return the runs of first-occurrence windows in the deduplicated stretches."""
    # Batch similar-sized buckets together so that one large bucket doesn't stall a vectorized sort.
    return (
        distinct_stretches.withColumn(
            "size", F.count("*").over(Window.partitionBy("anchor"))
        )
        .sortWithinPartitions("size", "anchor", *KEY, "start")
        .mapInArrow(_search_buckets, RUN_SCHEMA)
    )


def _search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        # A bucket with a single stretch whose anchor occurs once cannot contain duplicate windows.
        is_singleton = (batch["size"].to_numpy() == 1) & ~batch["recurs"].to_numpy(
            zero_copy_only=False
        )
        yield batch.select(RUN_COLUMNS).filter(is_singleton)
        batch = batch.filter(~is_singleton)
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bucket_starts, _ = find_runs(changes(buffer["anchor"].to_numpy()))
        split_points = bucket_starts[changes(bucket_starts // SORT_BATCH_SIZE)].tolist()
        for start, end in zip(split_points, split_points[1:]):
            yield _find_first_in_buckets(buffer[start:end])
        buffer = buffer[max(split_points, default=0) :]
    if buffer:
        yield _find_first_in_buckets(buffer)


def _find_first_in_buckets(buckets: pa.RecordBatch) -> pa.RecordBatch:
    """The runs of new windows in whole buckets, whose stretches come earliest first."""
    texts = buckets["data"].to_pylist()
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    offsets = sizes.cumsum() - sizes
    window_counts = buckets["windows"].to_numpy()
    length = sizes[0] - window_counts[0] + 1

    bucket_starts, _ = find_runs(changes(buckets["anchor"].to_numpy()))
    suffix_array = build_suffix_arrays(
        np.frombuffer(data, np.uint8), np.add.reduceat(sizes, bucket_starts)
    )
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets, window_counts)] = True
    suffix_array = suffix_array[is_window_start[suffix_array]]

    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    group_starts, _ = find_runs(changes(windows[suffix_array]))
    first_positions = np.sort(np.minimum.reduceat(suffix_array, group_starts))

    row_indices = offsets.searchsorted(first_positions, "right") - 1
    run_starts, run_lengths = find_runs(
        changes(first_positions - np.arange(len(first_positions)))
        | changes(row_indices)
    )
    row_indices = row_indices[run_starts]
    starts = (
        buckets["start"].to_numpy()[row_indices]
        + first_positions[run_starts]
        - offsets[row_indices]
    )
    keys = [buckets[name].take(row_indices) for name in KEY]
    return pa.record_batch(
        [*keys, starts.astype(np.int32), run_lengths.astype(np.int32)],
        list(RUN_COLUMNS),
    )


def _remove_duplicate_spans(first_runs: Column, length: int) -> Column:
    """Return the text's removed `spans` and `kept` bytes, given its first-occurrence runs."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        removed_spans, kept_bytes = [], []
        for data, doc_runs in zip(iter_values(texts), runs):
            spans = []
            for start, end in _complement_runs(doc_runs, len(data) - length + 1):
                if spans and start <= spans[-1][1]:
                    start, _ = spans.pop()
                spans.append((start, end + length - 1))
            bounds = [0, *[bound for span in spans for bound in span], len(data)]
            removed_spans.append(spans)
            kept_bytes.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        columns = [
            pa.array(removed_spans, spans_type),
            pa.array(kept_bytes, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    return remove_spans(text_bytes(), first_runs)
