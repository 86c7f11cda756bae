"""Exact deduplication using block ids, so hash collisions can never merge distinct texts.

Texts are split into fixed-size blocks, which are sorted and assigned integer ids. Adjacent ids are
paired and the pairs assigned new ids, until each document is reduced to a single id. Two texts are
equal if and only if they end at the same level with the same id. Only built-in functions are used,
and no row is larger than a block, regardless of text length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.documents import (
    KEY,
    document_key,
    select_kept_documents,
    text_bytes,
    join_results,
)
from uptake.operators.reshape import union_all
from uptake.operators.skew import hot_keys_from_counts, salted_join, left_join_lookup
from uptake.workspace import stored

BLOCK_BYTES = 2048
# A value id is a bucket number followed by this many bits for the rank within that bucket.
RANK_BITS = 28


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the text's `identity` and the `keep_id`, `group_size` and `kept` columns to every row.

    Among rows with the same text, the largest id is kept; a null id only if there is no other.
    Null text equals empty text. Duplicate rows each count in `group_size` and get the same result.
    """
    return join_results(docs, _resolve_duplicates(docs, block_bytes).drop("rows"))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the full row selected by `mark_exact_duplicates`."""
    return select_kept_documents(docs, _resolve_duplicates(docs, block_bytes))


def compute_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's `KEY`, `doc_id`, `rows` count and text `identity`.

    Identities depend only on the set of texts, not on their order or partitioning.
    """
    if block_bytes < 1:
        raise ValueError("a block has at least one byte")
    num_blocks = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast(
        "int"
    )
    blocks = (
        docs.select(*document_key(), "doc_id", text_bytes().alias("data"))
        .withColumns({"rows": F.lit(1).cast("long"), "width": num_blocks})
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn(
            "value", F.substring("data", F.col("place") * block_bytes + 1, block_bytes)
        )
        .drop("data")
    )
    num_docs = docs.count()

    def find_hot_buckets(values: DataFrame) -> dict:
        return hot_keys_from_counts(values.groupBy(_bucket()).count(), num_docs)

    hot = find_hot_buckets(blocks)
    levels = [stored(_assign_value_ids(blocks, hot), free_shuffles=True)]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        pairs = _pair_adjacent(levels[-1].filter("width > 1"))
        # A pair is never more frequent than its elements, so only recheck if there was skew.
        hot = hot and find_hot_buckets(pairs)
        levels.append(stored(_assign_value_ids(pairs, hot)))

    identities = union_all(
        value_ids.filter("width = 1").withColumn(
            "identity", F.concat_ws(":", F.lit(level), "name")
        )
        for level, value_ids in enumerate(levels)
    )
    return identities.groupBy(*KEY, "doc_id", "identity").agg(
        F.sum("rows").alias("rows")
    )


def _assign_value_ids(values: DataFrame, hot: Mapping[int, int]) -> DataFrame:
    """Replace each `value` with an integer id, `name`, that is unique per distinct value.

    This is a bucket sort: values are hashed into buckets, then sorted and ranked within each one.
    Skewed buckets, listed in `hot`, are deduplicated first, which produces the same ranks.
    """
    bucketed = values.withColumn("bucket", _bucket())
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    rank = F.when(rank < 1 << RANK_BITS, rank).otherwise(
        F.raise_error("out of names in a bucket")
    )
    value_id = F.shiftleft("bucket", RANK_BITS) + rank

    is_hot = F.col("bucket").isin(list(hot))
    encoded = bucketed.filter(~is_hot).withColumn("name", value_id)
    if hot:
        hot_rows = bucketed.filter(is_hot)
        distinct_values = hot_rows.select("bucket", "value").distinct()
        id_lookup = distinct_values.select(
            "bucket", F.col("value").alias("known"), value_id.alias("name")
        )
        joined = salted_join(hot_rows, id_lookup, "bucket", "id", how="inner", hot=hot)
        encoded = encoded.unionByName(joined.filter("value = known").drop("known"))
    return encoded.drop("bucket", "value")


def _bucket() -> Column:
    return F.shiftright(F.xxhash64("value"), RANK_BITS)


def _pair_adjacent(value_ids: DataFrame) -> DataFrame:
    """Pair the id at each even position with the next id, or with null if there is none."""
    is_left = F.col("place") % 2 == 0
    pair = F.struct(
        *[F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left)]
    )
    return value_ids.groupBy(
        *KEY,
        "doc_id",
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ).agg(F.sum(F.when(is_left, F.col("rows"))).alias("rows"), pair.alias("value"))


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = stored(compute_text_identities(docs, block_bytes))
    groups = identities.groupBy("identity").agg(
        F.max("doc_id").alias("largest"), F.sum("rows").alias("size")
    )
    # Most texts have no duplicates and need no entry in the lookup table.
    joined = left_join_lookup(
        identities, stored(groups.filter("size > 1")), "identity", "id"
    )
    keep_id = F.coalesce("largest", "doc_id")
    return joined.select(
        *KEY,
        "rows",
        "identity",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
