"""Minimizer-based text splitting that puts identical windows in stretches with the same anchor.

A window is a fixed-length substring at any offset. Its anchor is its minimizer, the smallest hash
of its byte n-grams, and so depends only on its content. A stretch is a run of consecutive windows
with the same anchor, and is less than three times as long as a window. Short n-grams produce fewer
stretches, while long n-grams produce anchors shared by fewer distinct windows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from uptake.llm.arrays import changes, find_runs
from uptake.llm.documents import iter_values

# Texts are hashed in batches of about this many bytes so that they fit in the CPU cache.
LOAD_BYTES = 1 << 16
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = "id long, variant long, start int, windows int, anchor long, recurs boolean"


class Excerpt(NamedTuple):
    """A slice of a document's bytes, beginning at offset `start`."""

    id: int
    variant: int
    start: int
    data: bytes


def split_into_stretches(
    excerpts: Iterable[Excerpt], length: int, ngram_size: int, with_bytes: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield batches of stretches that cover every window of `length` bytes exactly once.

    Rows follow `SCHEMA`, plus `data` if `with_bytes` is set. `recurs` is true if the anchor occurs
    at multiple positions in the stretch. Only then can the stretch contain duplicate windows.
    """
    buffer = []
    for batch in _batch_excerpts(excerpts, length):
        buffer.append(_split_batch(batch, length, ngram_size, with_bytes))
        if len(buffer) == 32:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def iter_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[Excerpt]:
    """Yield an `Excerpt` per row from record batches that contain its fields."""
    for batch in batches:
        yield from map(Excerpt, *[iter_values(batch[name]) for name in Excerpt._fields])


def _batch_excerpts(
    excerpts: Iterable[Excerpt], length: int
) -> Iterator[list[Excerpt]]:
    """Batch short excerpts, and split long ones into overlapping chunks so no window is lost."""
    batch, batch_bytes = [], 0
    for doc_id, variant, start, data in excerpts:
        for offset in range(0, len(data) - length + 1, LOAD_BYTES):
            chunk = data[offset : offset + LOAD_BYTES + length - 1]
            batch.append(Excerpt(doc_id, variant, start + offset, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= LOAD_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _split_batch(
    batch: list[Excerpt], length: int, ngram_size: int, with_bytes: bool
) -> pa.RecordBatch:
    ids, variants, doc_offsets, texts = zip(*batch)
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    offsets = sizes.cumsum() - sizes
    start_limits = offsets + sizes - length + 1

    hashes, minimizer_positions = _compute_minimizers(data, length, ngram_size)
    is_boundary = changes(minimizer_positions)
    is_boundary[offsets] = is_boundary[start_limits[:-1]] = True
    starts, window_counts = find_runs(is_boundary)
    excerpt_indices = offsets.searchsorted(starts, "right") - 1
    in_bounds = starts < start_limits[excerpt_indices]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    excerpt_indices = excerpt_indices[in_bounds]
    anchors = hashes[minimizer_positions[starts]].view(np.int64)

    # In periodic text the same anchor recurs every few bytes. Merge such runs, up to a size limit.
    is_boundary = changes(anchors) | changes(excerpt_indices)
    run_starts, run_lengths = find_runs(is_boundary)
    run_starts, run_lengths = find_runs(
        is_boundary
        | changes((starts - starts[run_starts].repeat(run_lengths)) // length)
    )
    starts = starts[run_starts]
    window_counts = np.add.reduceat(window_counts, run_starts)
    excerpt_indices = excerpt_indices[run_starts]

    columns = {
        "id": np.array(ids)[excerpt_indices],
        "variant": np.array(variants)[excerpt_indices],
        "start": (starts + (np.array(doc_offsets) - offsets)[excerpt_indices]).astype(
            np.int32
        ),
        "windows": window_counts.astype(np.int32),
        "anchor": anchors[run_starts],
        "recurs": run_lengths > 1,
    }
    if with_bytes:
        bounds = zip(starts.tolist(), (starts + window_counts + length - 1).tolist())
        columns["data"] = pa.array(
            [data[start:end] for start, end in bounds], pa.binary()
        )
    return pa.record_batch(columns)


def _compute_minimizers(
    data: bytes, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each offset and the leftmost minimizer position of each window."""
    word_size = max(size for size in (1, 2, 4, 8) if size <= ngram_size)
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=1)
    hashes = words * HASH_MULTIPLIER
    for shift in _doubling_shifts(word_size, ngram_size):
        hashes = (
            (hashes ^ hashes >> np.uint64(31))[:-shift] + hashes[shift:]
        ) * HASH_MULTIPLIER

    # Pack the position into the low bits so that the minimum also gives the argmin. The mask has
    # the same width in every batch, so identical windows break ties the same way.
    position_mask = (1 << (2 * LOAD_BYTES + length).bit_length()) - 1
    minima = hashes.view(np.int64) & ~position_mask | np.arange(len(hashes))
    for shift in _doubling_shifts(1, length - ngram_size + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return hashes, minima & position_mask


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `width` to `target_width` by doubling."""
    while shift := min(width, target_width - width):
        yield shift
        width += shift
