"""Pack documents into training sequences with harmonic bin packing (Lee and Lee 1985).

A piece longer than 1/(k+1) and at most 1/k of the capacity is in size class k, and a sequence of
that class holds exactly k pieces. The smallest pieces share the last class and are packed next-fit.
Each task therefore keeps one open sequence per class and runs independently of other tasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.numbers import long_array_literal
from uptake.llm.documents import text_or_empty
from uptake.llm.tokens import TOKEN_ID_BYTES, Encoder
from uptake.llm.workers import release_freed_memory, materialize_text_step

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "ids",
    "sequence_id",
    "offset",
)
PIECES_PER_BATCH = 1_000


class Piece(NamedTuple):
    """A slice of `length` token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class HarmonicPacker(NamedTuple):
    """Packs pieces into sequences of `capacity` tokens using `classes` size classes.

    With `cut_to_fit`, a piece that would leave more than 1/`classes` of its slot empty is split to
    fill a slot of the next class, and the remainder is handled the same way. Otherwise, only
    documents longer than a sequence are split, at the cost of roughly ten times as much padding.
    """

    capacity: int = 4096
    classes: int = 24
    cut_to_fit: bool = True

    def class_of(self, length: int) -> int:
        """Return the size class: how many such pieces fit in a sequence, capped at `classes`."""
        return min(self.capacity // length, self.classes)

    def cut(self, doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        """Split a document's token ids into consecutive pieces."""
        start, doc_tokens = 0, len(ids) // TOKEN_ID_BYTES
        while length := min(doc_tokens - start, self.capacity):
            size_class = self.class_of(length)
            slot_size = self.capacity // size_class
            if (
                self.cut_to_fit
                and size_class < self.classes
                and (slot_size - length) * self.classes > slot_size
            ):
                length = self.capacity // (size_class + 1)
            piece_ids = ids[start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES]
            yield Piece(doc_id, start, length, doc_tokens, piece_ids)
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces into sequences, yielding each sequence as soon as it is complete."""
        open_sequences = defaultdict(list)
        last_class_tokens = 0
        for piece in pieces:
            size_class = self.class_of(piece.length)
            if size_class == self.classes:
                last_class_tokens += piece.length
                if last_class_tokens > self.capacity:
                    yield open_sequences.pop(size_class)
                    last_class_tokens = piece.length
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield open_sequences.pop(size_class)
        yield from self._merged(
            piece for sequence in open_sequences.values() for piece in sequence
        )

    def _merged(self, pieces: Iterable[Piece]) -> list[list[Piece]]:
        """Repack the pieces of incomplete sequences using first-fit decreasing."""
        sequences, free_space = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            idx = next(
                (i for i, free in enumerate(free_space) if piece.length <= free),
                len(free_space),
            )
            if idx == len(free_space):
                sequences.append([])
                free_space.append(self.capacity)
            sequences[idx].append(piece)
            free_space[idx] -= piece.length
        return sequences


def pack_documents(
    docs: DataFrame, encoder: Encoder, packer: HarmonicPacker = HarmonicPacker()
) -> DataFrame:
    """Tokenize and pack documents, returning one row of `PIECE_COLUMNS` per piece.

    Every token of every input row appears in exactly one piece. `ids` holds the piece's token ids as
    little-endian 32-bit integers. Sequences are numbered from 0 in approximate document order, with
    no shuffle. A null or empty text yields one piece containing only the end token. Duplicate rows
    are each packed, and only `doc_id` and the text are read.
    """
    if min(packer.capacity, packer.classes) < 1:
        raise ValueError("capacity and classes have to be positive")
    fields = {name: "binary" if name == "ids" else "long" for name in PIECE_COLUMNS}
    arrow_types = [
        pa.binary() if dtype == "binary" else pa.int64() for dtype in fields.values()
    ]

    def iter_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder.start()
        encoded = (
            doc
            for batch in batches
            for doc in zip(batch[0].to_pylist(), encode(batch[1]))
        )
        rows = _iter_piece_rows(
            packer.fill(piece for doc in encoded for piece in packer.cut(*doc))
        )
        while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows), arrow_types)), list(fields)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from iter_piece_batches(batches)
        release_freed_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    packed = texts.mapInArrow(
        pack_partition, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
    # A retried task may see its rows in a different order, so materialize a single attempt's output.
    packed = materialize_text_step(packed.withColumn("task", F.spark_partition_id()))

    counts = dict(packed.groupBy("task").agg(F.max("sequence_id") + 1).collect())
    id_offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    global_id = F.col("sequence_id") + long_array_literal(id_offsets)[F.col("task")]
    return packed.withColumn("sequence_id", global_id).drop("task")


def padded_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and its pieces' `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.rpad(ids, capacity * TOKEN_ID_BYTES, padding).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_piece_rows(sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length
