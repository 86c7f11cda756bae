"""Interleave sources with Pfair scheduling so every prefix of the mix matches the target weights.

Each source's documents are shuffled and split into equal-sized blocks, and `pfair` assigns each
block a slot. After any t slots, the block count of a source with weight w differs from w * t by
less than one. Weights and slots are DataFrames, so any number of sources can be weighted separately.

The schedule is computed from sizes alone. Only the selected documents are then shuffled into place.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm.documents import document_key, text_or_empty
from uptake.llm.pfair import SCHEDULE_COLUMNS, build_pfair_schedule
from uptake.operators.reshape import constant_rows
from uptake.operators.skew import BROADCAST_ROWS, broadcast_if_small
from uptake.session import num_shuffle_partitions
from uptake.workspace import stored

# Approximate upper bound on the sum of integer weights. Gives more precision than the input floats.
WEIGHT_SCALE = 2**62
# Approximate size of one training sequence, in bytes.
BLOCK_SIZE = 8_192
# A source's last block takes a full slot even when nearly empty, so each source should have several.
BLOCKS_PER_SOURCE = 8

# A mapping from source to weight, or a DataFrame with one (`source`, `weight`) row per source.
Weights = Mapping[str | None, float] | DataFrame


def text_size() -> Column:
    """Return the default document size: its UTF-8 byte length plus one for the end marker."""
    return F.octet_length(text_or_empty()) + 1


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, max_boost: float = 1.25
) -> DataFrame:
    """Return a `weight` for each `source`, proportional to its size raised to `exponent`.

    This upweights small sources. Each weight is capped at `max_boost` times the source's share of
    the corpus, so a mix without repeats uses at least about 1 / `max_boost` of the corpus. Null is
    treated as a separate source.
    """
    size = F.col("size")
    sizes = stored(docs.groupBy("source").agg(F.sum(text_size()).alias("size")))
    total_size, max_weight = sizes.agg(F.sum(size), F.max(size**exponent)).first()
    raw_weight = size**exponent / (max_weight or 1)
    cap = size / (total_size or 1) * max_boost

    # Redistribute excess weight from capped sources until no further source reaches its cap.
    scale, prev_capped_size = 0.0, -1
    while True:
        is_capped = raw_weight * scale >= cap
        capped_size, uncapped_weight = sizes.agg(
            F.zeroifnull(F.sum(F.when(is_capped, size))),
            _deterministic_sum(F.when(~is_capped, raw_weight)),
        ).first()
        if capped_size == prev_capped_size or not uncapped_weight:
            return sizes.select(
                "source", F.least(raw_weight * scale, cap).alias("weight")
            )
        prev_capped_size = capped_size
        scale = max(
            scale, (1 - max_boost * prev_capped_size / total_size) / uncapped_weight
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int | None = None,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the longest mix with the given weights that uses each document at most `epochs` times.

    The mix ends at the first slot whose source is exhausted, and all remaining documents are dropped.
    The weight for None is shared by the null `source` and all unlisted sources. Zero-weight sources
    are excluded, and weights of sources without documents are ignored.

    `block_size` defaults to `BLOCK_SIZE`, reduced if small sources would underfill their blocks: the
    larger of the smallest source and the mean document should span `BLOCKS_PER_SOURCE` blocks.

    Each row holds the full `document`, its `epoch`, and its block's `weight`, index, `release`,
    `deadline` and `slot`. Rows are ordered by `slot` and `start`, the cumulative `size` of earlier
    rows from the same source. A document belongs to the block it starts in and may span later
    blocks. Sizes that are null or below 1 count as 1. Duplicate rows are retained and distributed
    like any other row, but their positions depend on the input partitioning.
    """
    if epochs < 1 or (block_size is not None and block_size < 1):
        raise ValueError("block size and epochs must be positive")
    shares = _build_shares(docs.sparkSession, weights)
    hashed_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key().alias("source"),
        F.greatest(text_size() if size is None else size, F.lit(1))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), *document_key()).alias("draw"),
    )
    hashed_docs, doc_metadata = _break_ties(hashed_docs)
    doc_offsets, stream_totals = _compute_stream_offsets(
        _assign_streams(doc_metadata, shares)
    )
    streams = stored(stream_totals.join(shares, "stream"))
    block_size = block_size or _choose_block_size(streams)
    schedule, num_slots = _schedule_blocks(streams, block_size, epochs)

    assignments = (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
        )
        .withColumn("start", F.col("start") + F.col("epoch") * F.col("supply"))
        .withColumn("block", F.call_function("div", F.col("start"), F.lit(block_size)))
        .join(schedule, ["stream", "block"])
    )
    return _partition_by_slot(hashed_docs, assignments, num_slots).sortWithinPartitions(
        "slot", "start"
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the documents from `mix_sources` in mix order, with only their original columns."""
    return mix_sources(docs, weights, **options).select("document.*")


def to_integer_weights(weights: Mapping) -> dict:
    """Convert positive weights to proportional integers, in lowest terms if the ratio is simple."""
    total = sum(map(Fraction, weights.values()))
    exact = {key: Fraction(weight) / total for key, weight in weights.items()}
    simplified, scale = {}, 1
    for key, share in exact.items():
        simplified[key] = share.limit_denominator()
        scale = math.lcm(scale, simplified[key].denominator)
        if scale > WEIGHT_SCALE or not math.isclose(
            simplified[key], share, rel_tol=1e-15
        ):
            return {
                key: max(round(share * WEIGHT_SCALE), 1) for key, share in exact.items()
            }
    return {key: int(share * scale) for key, share in simplified.items()}


def _source_key() -> Column:
    """Encode `source` as a non-null string key that sorts the null source first."""
    return F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))


def _deterministic_sum(fraction: Column) -> Column:
    """Sum values between 0 and 1 as decimals so the result is independent of row order."""
    return F.sum(fraction.cast("decimal(38,26)")).cast("double")


def _build_shares(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and convert them to a DataFrame of `stream` and integer `share`."""
    error_message = "weights must be finite and not negative, and one for each source"
    if isinstance(weights, Mapping):
        if not all(0 <= w < math.inf for w in weights.values()):
            raise ValueError(error_message)
        int_weights = to_integer_weights(
            {source: float(w) for source, w in weights.items() if w}
        )
        rows = [(source, int_weights.get(source, 0)) for source in weights]
        shares = constant_rows(spark, rows, "source string, share long")
    else:
        weight = F.col("weight").cast("double")
        weights = stored(weights.select("source", "weight"))
        max_weight, num_valid, num_rows, num_sources = weights.agg(
            F.max(weight),
            F.count_if((weight >= 0) & (weight < math.inf)),
            F.count("*"),
            F.count_distinct(_source_key()),
        ).first()
        if not num_valid == num_rows == num_sources:
            raise ValueError(error_message)
        normalized = weight / (max_weight or 1)
        scale = WEIGHT_SCALE / (
            weights.agg(_deterministic_sum(normalized)).first()[0] or 1
        )
        share = F.greatest(
            F.rint(normalized * scale).cast("long"), (weight > 0).cast("long")
        )
        shares = weights.withColumn("share", share)
    return shares.select(_source_key().alias("stream"), "share")


def _assign_streams(doc_metadata: DataFrame, shares: DataFrame) -> DataFrame:
    """Keep rows with a positive weight and add `stream`: their source, or the null one if unlisted."""
    fallback = shares.filter(F.col("stream") == "").first()
    share_lookup = broadcast_if_small(shares, BROADCAST_ROWS)
    return (
        doc_metadata.join(share_lookup, F.col("source") == F.col("stream"), "left")
        .filter(F.coalesce("share", F.lit(fallback.share if fallback else 0)) > 0)
        .select(*doc_metadata.columns, F.coalesce("stream", F.lit("")).alias("stream"))
    )


def _choose_block_size(streams: DataFrame) -> int:
    """Size blocks for the smallest stream while keeping the slot count linear in the row count."""
    reference_size = F.greatest(F.min("supply"), F.sum("supply") / F.sum("rows"))
    block_size = streams.agg(F.ceil(reference_size / BLOCKS_PER_SOURCE)).first()[0]
    return min(block_size or BLOCK_SIZE, BLOCK_SIZE)


def _schedule_blocks(
    streams: DataFrame, block_size: int, epochs: int
) -> tuple[DataFrame, int]:
    """Schedule blocks until a stream is exhausted.

    Return each block's `stream`, `weight` and `SCHEDULE_COLUMNS`, along with the number of slots.
    """
    num_blocks = F.call_function(
        "div", F.col("supply") * epochs + block_size - 1, F.lit(block_size)
    )
    total_shares, min_deadline = streams.agg(
        F.sum("share"), F.min((num_blocks + 1) / F.col("share"))
    ).first()
    # The first missing block is scheduled before its deadline, which bounds the schedule length.
    max_slots = math.ceil(total_shares * min_deadline) + 1 if total_shares else 0
    schedule = stored(build_pfair_schedule(streams, max_slots))
    blocks = schedule.join(broadcast_if_small(streams, BROADCAST_ROWS), "stream")
    num_slots = (
        blocks.filter(F.col("block") >= num_blocks).agg(F.min("slot")).first()[0] or 1
    )
    weight = (F.col("share") / (total_shares or 1)).alias("weight")
    return (
        blocks.filter(F.col("slot") < num_slots).select(
            "stream", weight, *SCHEDULE_COLUMNS
        ),
        num_slots,
    )


def _break_ties(hashed_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique `draw` each, and a materialized copy without `document`.

    Duplicates are rehashed with their row position, then materialized so retries see the same hashes.
    """
    doc_metadata = stored(hashed_docs.drop("document"))
    ties = stored(
        doc_metadata.groupBy("draw").count().filter("count > 1").drop("count")
    )
    if ties.isEmpty():
        return hashed_docs, doc_metadata
    ties = broadcast_if_small(ties)
    salted_hash = F.xxhash64("draw", F.monotonically_increasing_id())
    rehashed = stored(
        hashed_docs.join(ties, "draw", "left_semi").withColumn("draw", salted_hash)
    )
    return (
        hashed_docs.join(ties, "draw", "left_anti").unionByName(rehashed),
        doc_metadata.join(ties, "draw", "left_anti").unionByName(
            rehashed.drop("document")
        ),
    )


def _compute_stream_offsets(doc_metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's `start` offset in its stream, in `draw` order, and per-stream totals."""
    bucketed = _with_range_bucket(doc_metadata, per_task=8)
    aggregations = F.sum("size").alias("size"), F.count("*").alias("rows")
    bucket_totals = stored(bucketed.groupBy("stream", "range").agg(*aggregations))
    offsets = bucket_totals.select(
        "stream",
        "range",
        _cumulative_size_before("range", "stream").alias("offset"),
        F.sum("size").over(Window.partitionBy("stream")).alias("supply"),
    )
    start = F.col("offset") + _cumulative_size_before("draw", "stream", "range")
    stream_totals = (
        bucket_totals.groupBy("stream")
        .sum("size", "rows")
        .toDF("stream", "supply", "rows")
    )
    return (
        bucketed.join(offsets, ["stream", "range"]).withColumn("start", start),
        stream_totals,
    )


def _partition_by_slot(
    hashed_docs: DataFrame, assignments: DataFrame, num_slots: int
) -> DataFrame:
    """Attach the assigned positions to the documents and partition them by `slot`.

    Partitions cover equal slot ranges, and therefore a contiguous range of `draw` hashes per source.
    Documents are routed by the bounds of those ranges, so the routing table grows with sources times
    partitions, not with the row count. Positions go through the same shuffle and are matched to
    their documents within each partition.
    """
    num_partitions = num_shuffle_partitions(hashed_docs.sparkSession)
    partition_id = (
        (F.col("slot") * num_partitions / num_slots).cast("int").alias("task")
    )
    position = F.struct("weight", *SCHEDULE_COLUMNS, "start", "size").alias("place")
    positions = stored(
        assignments.select(partition_id, "source", "draw", "epoch", position)
    )
    routes = stored(
        _with_range_bucket(positions, per_task=1)
        .groupBy("task", "source", "range", "epoch")
        .agg(F.min("draw").alias("low"), F.max("draw").alias("high"))
    )
    key_cols = ("task", "draw", "epoch")
    return (
        _with_range_bucket(hashed_docs, per_task=1)
        .join(broadcast_if_small(routes, BROADCAST_ROWS), ["source", "range"])
        .filter(F.col("draw").between(F.col("low"), F.col("high")))
        .select(*key_cols, "document")
        .unionByName(positions.drop("source"), allowMissingColumns=True)
        .repartitionById(num_partitions, F.col("task"))
        .withColumn(
            "place",
            F.first("place", ignorenulls=True).over(Window.partitionBy(*key_cols)),
        )
        .filter(F.col("document").isNotNull())
        .select("document", "epoch", "place.*")
    )


def _with_range_bucket(df: DataFrame, per_task: int) -> DataFrame:
    """Add a `range` bucket from the high bits of `draw`.

    Because `draw` is a hash, buckets are balanced and a large source is spread across all tasks.
    """
    range_bits = (per_task * num_shuffle_partitions(df.sparkSession)).bit_length()
    return df.withColumn("range", F.shiftright("draw", 64 - range_bits))


def _cumulative_size_before(order_col: str, *partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "size"
    )
