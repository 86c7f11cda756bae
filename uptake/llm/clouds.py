"""Connect a dense cluster ("cloud") of hash codes without pairwise comparisons.

Near-duplicates of one template have codes within a few bits of a common centre, so they share
buckets under any banding scheme. However, two codes differ in exactly the bits where only one of
them differs from the centre. They are therefore within a given Hamming distance if and only if
they can reach a common point in at most that many total bit flips towards the centre. Grouping by
point finds all such matches, with work linear in the number of codes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.session import num_shuffle_partitions

BITS = 64
# Maximum number of probe points per code. This determines the cluster radius.
POINTS_PER_CODE = 700


def cloud_radius(distance: int) -> int:
    """Return the largest Hamming radius at which a code probes at most `POINTS_PER_CODE` points."""

    def count_points(radius: int) -> int:
        return sum(math.comb(radius, steps) for steps in range(distance + 1))

    return max(
        radius for radius in range(BITS + 1) if count_points(radius) <= POINTS_PER_CODE
    )


def majority_code() -> Column:
    """Aggregate `code` by bitwise majority, keeping the bits set in over half of the group."""
    majority_flags = (
        2 * F.sum(F.getbit("code", F.lit(bit))) > F.count("*") for bit in range(BITS)
    )
    masks = (
        F.shiftleft(flag.cast("long"), bit) for bit, flag in enumerate(majority_flags)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def cloud_links(members: DataFrame, distance: int) -> DataFrame:
    """Return edges `a`, `b` connecting all `code` values within `distance` that share a `centre`.

    No edge exceeds the Hamming distance `distance`. A code that matches any other at a probe point
    also matches the code nearest to that point, so one edge per probe is enough. Only codes within
    `distance` of a point probe it, which bounds each window partition regardless of cluster size.
    """
    # There are far fewer codes than probes, so AQE would coalesce them into too few partitions.
    num_partitions = num_shuffle_partitions(members.sparkSession)
    distinct_codes = (
        members.select("code", "centre").repartition(num_partitions, "code").distinct()
    )
    probes = distinct_codes.mapInArrow(
        partial(_expand_towards_centre, distance), "point long, steps long, code long"
    )
    nearest = F.min(F.struct("steps", "code")).over(Window.partitionBy("point"))
    return (
        probes.withColumn("nearest", nearest)
        .filter(F.col("steps") + F.col("nearest.steps") <= distance)
        .select(F.col("code").alias("a"), F.col("nearest.code").alias("b"))
        .filter("a != b")
        .distinct()
    )


def _expand_towards_centre(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each code's points up to `distance` bit flips towards its centre, lowest bits first."""

    def generate_probes(
        codes: np.ndarray, points: np.ndarray, diff_bits: np.ndarray, steps: int
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"point": points, "steps": np.full(len(codes), steps), "code": codes}
        )
        while steps < distance and (is_active := diff_bits != 0).any():
            codes = codes[is_active]
            points = points[is_active]
            diff_bits = diff_bits[is_active]
            lowest_bit = diff_bits & -diff_bits
            diff_bits = diff_bits ^ lowest_bit
            yield from generate_probes(codes, points ^ lowest_bit, diff_bits, steps + 1)

    for batch in batches:
        codes = batch["code"].to_numpy()
        yield from generate_probes(codes, codes, codes ^ batch["centre"].to_numpy(), 0)
