"""Uniform random shuffling into exact-size shards with a single exchange of the rows.

First, an allocation matrix is sampled that gives the number of rows each input partition sends to
each output cell, distributed as under a uniform permutation (Gustedt 2003). Each partition permutes
its rows and assigns them to cells according to its matrix row, then each cell permutes its rows.

A cell is an output partition that holds a contiguous range of slots in one shard. It is about the
size of an input partition, so a shard can be far larger than one task could handle. The full matrix
is never materialized: each task samples its own row from shared seeds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.numbers import long_array_literal
from uptake.llm.documents import temp_column_names
from uptake.workspace import checkpointed

# Low bits that monotonically_increasing_id uses for the row index. The partition id is above them.
ROW_BITS = 33


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based, contiguous `shard` and `slot` numbers and return the rows in that order.

    Shard row counts differ by at most one, with the remainder going to the lowest-numbered shards.
    Column values are ignored, so nulls and duplicates get no special treatment. The result is
    deterministic for the same seed and input partitions.
    """
    if shards < 1:
        raise ValueError("there has to be at least one shard")
    row_id_col, cell_col = temp_column_names(df, "place", "cell")
    # Checkpoint so that a retried task sees exactly the rows that were counted.
    indexed = checkpointed(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    sizes = _partition_sizes(
        indexed.select(F.shiftright(row_id_col, ROW_BITS).alias("partition"))
    )

    cells_per_shard = -(-len(sizes) // shards)
    capacities = np.array(
        [
            _split_evenly(size, cells_per_shard)
            for size in _split_evenly(sizes.sum(), shards)
        ]
    )
    slot_offsets = long_array_literal((capacities.cumsum(axis=1) - capacities).ravel())

    assigned = indexed.withColumn(
        cell_col, _target_cell(F.col(row_id_col), sizes, capacities.ravel(), seed)
    )
    shuffle_window = Window.partitionBy(cell_col).orderBy(
        F.xxhash64(F.lit(seed), row_id_col), row_id_col
    )
    shard_columns = {
        "shard": F.floor(F.col(cell_col) / cells_per_shard).cast("int"),
        "slot": slot_offsets[F.col(cell_col)] + F.row_number().over(shuffle_window) - 1,
    }
    return (
        assigned.repartitionById(capacities.size, F.col(cell_col))
        .withColumns(shard_columns)
        .drop(row_id_col, cell_col)
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    shuffled = shuffle_into_shards(df, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled.write.partitionBy("shard").parquet(path)


def sample_partition_allocation(
    partition_id: int, sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """Sample a partition's row count for each cell, given all partition sizes and cell capacities.

    The partition range is bisected repeatedly, and the cell capacities are randomly split between
    the halves. Each split is seeded only by `seed` and the range bounds, so all tasks agree on it.
    """
    low, high = 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_allocation = sample_hypergeometric(
            rng, capacities, sizes[low:middle].sum()
        )
        if partition_id < middle:
            high, capacities = middle, lower_allocation
        else:
            low = middle
            capacities = capacities - lower_allocation
    return capacities


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the per-category counts of `sample_size` items drawn without replacement.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This one selects
    items by Bernoulli trials, then corrects any surplus or shortfall in the same way. All items are
    treated symmetrically, so the distribution is exact.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _partition_sizes(partition_ids: DataFrame) -> np.ndarray:
    counts = dict(partition_ids.groupBy("partition").count().collect())
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _target_cell(
    row_id: Column, sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> Column:
    def sample_targets(partition_id: int) -> np.ndarray:
        cells = np.arange(len(capacities), dtype=np.int32)
        targets = cells.repeat(
            sample_partition_allocation(partition_id, sizes, capacities, seed)
        )
        return np.random.default_rng(
            [seed, partition_id, partition_id + 1]
        ).permutation(targets)

    @F.arrow_udf("int")
    def target_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_partition = targets = None
        for row_ids in batches:
            partition_ids, row_indices = np.divmod(row_ids.to_numpy(), 1 << ROW_BITS)
            cells = np.empty(len(row_ids), np.int32)
            for partition_id in np.unique(partition_ids):
                if partition_id != current_partition:
                    current_partition = partition_id
                    targets = sample_targets(partition_id)
                in_partition = partition_ids == partition_id
                cells[in_partition] = targets[row_indices[in_partition]]
            yield pa.array(cells)

    return target_cell(row_id)
