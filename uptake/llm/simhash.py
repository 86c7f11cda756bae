"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Texts are read once. Documents with the same fingerprint are collapsed into one node before the
search, so any number of duplicates costs no more to search than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from uptake.llm.components import connected_components
from uptake.llm.documents import (
    KEY,
    document_key,
    iter_values,
    select_kept_documents,
    text_bytes,
)
from uptake.llm.pigeonhole import BITS, find_hamming_edges
from uptake.llm.workers import materialize_text_step
from uptake.operators.skew import salted_join, left_join_lookup
from uptake.workspace import stored

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Number of hashes whose bits are counted in one batch.
HASHES_PER_BATCH = 50_000


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, hex `fingerprint` and near-duplicate group of each input row.

    Fingerprints within Hamming distance `max_distance` share an edge, and each connected component
    is a group. `component_id` is its smallest id, `group_size` is its row count, and `kept` marks
    the document with that id. Texts without words have a zero fingerprint, so they share a group.
    """
    fingerprint = F.lower(F.lpad(F.hex("code"), BITS // 4, "0")).alias("fingerprint")
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    return grouped.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id per `mark_near_duplicates` group, with all its columns."""
    duplicates = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    return select_kept_documents(
        docs, duplicates.groupBy(*KEY, "kept").agg(F.count("*").alias("rows"))
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text with fewer than `shingle_words` words is treated as one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _fingerprint_column(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words) for text in iter_values(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash("data")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select("doc_id", *document_key(), text_bytes().alias("data"))
    fingerprint = _fingerprint_column(shingle_words).alias("code")
    fingerprinted = materialize_text_step(texts.select("doc_id", *KEY, fingerprint))
    nodes = stored(
        fingerprinted.groupBy("code").agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first"), F.count("*").alias("rows")
        )
    )

    edges = stored(find_hamming_edges(nodes.select("code"), max_distance))
    roots = connected_components(edges).toDF("code", "root")
    nodes_with_root = nodes.join(roots, "code", "left").withColumn(
        "root", F.coalesce("root", "code")
    )
    groups = nodes_with_root.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("size")
    )
    # Most documents are in singleton groups and need no entry in the lookup table.
    group_lookup = salted_join(
        nodes_with_root.select("code", "root"),
        groups.filter("size > 1"),
        "root",
        "code",
        how="inner",
    )

    canonical_doc = F.coalesce("first", F.struct(*KEY, "doc_id"))
    return left_join_lookup(
        fingerprinted, stored(group_lookup.drop("root")), "code", "id"
    ).withColumns(
        {
            "component_id": canonical_doc["doc_id"],
            "group_size": F.coalesce("size", F.lit(1)),
            "kept": (canonical_doc["id"] == F.col("id"))
            & (canonical_doc["variant"] == F.col("variant")),
        }
    )
