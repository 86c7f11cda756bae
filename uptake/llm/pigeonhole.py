"""Link all 64-bit codes within a Hamming distance using the general pigeonhole principle.

The bits are split into m parts. If per-part thresholds of at least -1 sum to `distance - m + 1`, any
two codes within the distance are within the threshold in some part (Qin et al. 2018). Any such
allocation finds every edge, so each code uses its cheapest one: it skips parts where its value is
common and probes a wider radius where its value is rare.

Only fixed-size bit counts and histograms are collected. They affect the cost, not the result.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.arrays import changes, concat_ranges, find_runs
from uptake.llm.clouds import BITS, cloud_links, cloud_radius, majority_code
from uptake.llm.components import EDGE_SCHEMA, build_star_edges
from uptake.operators.skew import left_join_lookup
from uptake.session import num_shuffle_partitions
from uptake.workspace import stored

# Maximum bits per histogram. Wider parts are estimated from several histograms.
HISTOGRAM_BITS = 16
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 50
# Number of candidate pairs verified at a time.
CANDIDATES_PER_BATCH = 500_000
# Target number of tiles per task, for load balancing.
TILES_PER_TASK = 8
# Cap on the codes and probes a tile can grow to, which bounds its memory use and run time.
MAX_TILE_CODES = 16_384
# Above this many codes and probes, linking a bucket with `cloud_links` is cheaper than verifying it.
DENSE_BUCKET_THRESHOLD = 32_768


def find_hamming_edges(
    codes: DataFrame,
    distance: int,
    tile_codes: int = 512,
    cloud_codes: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `distance` bits.

    `codes` is a materialized DataFrame of distinct `code` values. A bucket with more than
    `tile_codes` codes or probes is split into tiles that are distributed across tasks. Pairs are
    generated in bounded batches within a task and reduced to star edges before being emitted. If a
    bucket's codes and probes both exceed `cloud_codes`, entries near its centre are linked by
    `cloud_links` instead. Neither threshold affects the result.
    """
    plan = fit_probe_plan(codes, distance)
    entries = codes.mapInArrow(plan.entries, "bucket long, code long, is_probe boolean")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return (
            tiles.repartition(
                num_shuffle_partitions(codes.sparkSession), "bucket", "tile"
            )
            .sortWithinPartitions("bucket", "tile", "is_probe")
            .mapInArrow(partial(_verify_candidates, distance), EDGE_SCHEMA)
        )

    skewed_buckets = find_skewed_buckets(entries, tile_codes)
    dense_buckets = skewed_buckets.filter(F.least("indexed", "probes") > cloud_codes)
    if dense_buckets.isEmpty():
        return verify_tiles(replicate_to_tiles(entries, skewed_buckets, tile_codes))
    clustered, remaining = split_dense_clusters(entries, dense_buckets, distance)
    tiles = replicate_to_tiles(
        remaining, find_skewed_buckets(remaining, tile_codes), tile_codes
    )
    return verify_tiles(tiles).union(cloud_links(clustered, distance))


def find_skewed_buckets(entries: DataFrame, tile_codes: int) -> DataFrame:
    """Return the buckets whose `indexed` or `probes` count exceeds `tile_codes`."""
    is_probe = F.col("is_probe")
    sizes = entries.groupBy("bucket").agg(
        F.count_if(~is_probe).alias("indexed"), F.count_if(is_probe).alias("probes")
    )
    return stored(sizes.filter(F.greatest("indexed", "probes") > tile_codes))


def split_dense_clusters(
    entries: DataFrame, dense_buckets: DataFrame, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Split entries into those near a dense bucket's `centre` and those still to be verified.

    The two sets overlap by `distance` bits, so every matching pair is fully contained in one of them.
    """
    dense_entries = left_join_lookup(entries, dense_buckets, "bucket", "code").dropna(
        subset="indexed"
    )
    centres = stored(
        dense_entries.groupBy("bucket").agg(majority_code().alias("centre"))
    )
    with_centres = left_join_lookup(entries, centres, "bucket", "code")
    centre_dist = F.bit_count(F.col("code").bitwiseXOR(F.col("centre")))
    radius = cloud_radius(distance)
    remaining = with_centres.filter(
        centre_dist.isNull() | (centre_dist > radius - distance)
    ).drop("centre")
    return with_centres.filter(centre_dist <= radius), remaining


def replicate_to_tiles(
    entries: DataFrame, skewed_buckets: DataFrame, tile_codes: int
) -> DataFrame:
    """Replicate entries so that each (code, probe) pair in a bucket appears in exactly one tile.

    Smaller tiles require more replication, so the tile size grows beyond `tile_codes`, up to
    `MAX_TILE_CODES`, once a bucket alone yields `TILES_PER_TASK` tiles for every task.
    """
    is_probe = F.col("is_probe")
    indexed = F.col("indexed")
    probes = F.col("probes")
    target_tiles = TILES_PER_TASK * num_shuffle_partitions(entries.sparkSession)
    scaled_size = F.least(
        F.sqrt(indexed / target_tiles * probes), F.lit(MAX_TILE_CODES)
    )
    tile_size = F.greatest(scaled_size, F.lit(tile_codes))
    grids = skewed_buckets.select(
        "bucket",
        F.ceil(indexed / tile_size).alias("height"),
        F.ceil(probes / tile_size).alias("width"),
    )

    # Replicate each code across a row of its bucket's grid and each probe across a column. A skewed
    # bucket with no probes therefore produces no tiles and costs nothing.
    height = F.col("height")
    width = F.col("width")
    step = F.col("step")
    row = F.when(is_probe, step).otherwise(F.pmod(F.xxhash64("code"), height))
    column = F.when(is_probe, F.pmod(F.xxhash64("code"), width)).otherwise(step)
    tile = row * width + column
    num_replicas = F.when(is_probe, height).otherwise(width)
    return (
        left_join_lookup(entries, grids, "bucket", "code")
        .fillna(1, ["height", "width"])
        .filter(num_replicas > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select("bucket", tile.alias("tile"), "is_probe", "code")
    )


class ProbePlan:
    """A split of the code bits into parts, with estimated candidate counts for each part value."""

    def __init__(
        self, parts: list[list[int]], histograms: np.ndarray, total: int, distance: int
    ):
        self.parts = parts
        self.total = total
        self.distance = distance
        freqs = iter(histograms / max(total, 1))
        self._rings = [
            [
                (bits, _rings(next(freqs)[: 1 << len(bits)], distance))
                for bits in _split_into_segments(part)
            ]
            for part in parts
        ]

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost, indexed by part, threshold + 1 and code."""
        costs = np.zeros((len(self.parts), self.distance + 2, len(codes)))
        for part_idx, part in enumerate(self.parts):
            # Assume the segments of a part are independent.
            freqs = [1.0] + [0.0] * self.distance
            for bits, rings in self._rings[part_idx]:
                segment_freqs = rings[:, _extract_bits(codes, bits)]
                freqs = [
                    sum(freqs[k] * segment_freqs[radius - k] for k in range(radius + 1))
                    for radius in range(self.distance + 1)
                ]
            probes = [
                [math.comb(len(part), radius)] for radius in range(self.distance + 1)
            ]
            costs[part_idx, 1:] = PROBE_COST * np.array(
                probes, float
            ) + self.total * np.array(freqs)
        return costs.cumsum(axis=1)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each code once per bucket it is indexed in and once per bucket it probes."""

        def make_batch(
            buckets: np.ndarray, codes: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            flags = np.full(len(codes), is_probe)
            return pa.record_batch(
                {"bucket": buckets, "code": codes, "is_probe": flags}
            )

        for codes in _iter_codes(batches):
            thresholds = allocate_thresholds(self.costs(codes))
            for part_idx, (part, threshold) in enumerate(zip(self.parts, thresholds)):
                buckets = part_idx << 32 | _extract_bits(codes, part)
                yield make_batch(buckets, codes, False)
                for radius in range(threshold.max() + 1):
                    base_buckets = buckets[threshold >= radius]
                    probe_codes = codes[threshold >= radius]
                    for flipped in combinations(range(len(part)), radius):
                        yield make_batch(
                            base_buckets ^ sum(1 << bit for bit in flipped),
                            probe_codes,
                            True,
                        )


def fit_probe_plan(codes: DataFrame, distance: int) -> ProbePlan:
    """Build a probe plan by grouping correlated bits into parts and computing their histograms."""
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance has to be from 0 to {BITS - 1}")
    total = codes.count()
    cooccurrences = _collect_counts(
        codes.mapInArrow(_count_bit_cooccurrences, "cell long, n long"), BITS * BITS
    )
    parts = group_bits(
        cooccurrences.reshape(BITS, BITS), total, part_count(total, distance)
    )

    segments = [bits for part in parts for bits in _split_into_segments(part)]
    counts = codes.mapInArrow(
        partial(_count_segment_values, segments), "cell long, n long"
    )
    histograms = _collect_counts(counts, len(segments) << HISTOGRAM_BITS).reshape(
        len(segments), -1
    )
    return ProbePlan(parts, histograms, total, distance)


def part_count(total: int, distance: int) -> int:
    """Return the cheapest number of parts for `total` codes. More codes favour fewer, wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        part_units = np.array_split(range(distance + 1), num_parts)
        probes = sum(
            math.comb(width, radius)
            for units in part_units
            for radius in range(len(units))
        )
        return num_parts * PROBE_COST + probes * (PROBE_COST + total / 2**width)

    return min(range(2, max(distance + 1, 2) + 1), key=estimate_cost)


def group_bits(
    cooccurrences: np.ndarray, total: int, num_parts: int
) -> list[list[int]]:
    """Split the bits evenly into parts, greedily adding the bit most correlated with each part.

    This concentrates the skew in a few parts, which a code can then skip.
    """
    means = cooccurrences.diagonal() / max(total, 1)
    std = np.sqrt(means * (1 - means)) + 1e-9
    correlation = abs(
        cooccurrences / max(total, 1) - np.outer(means, means)
    ) / np.outer(std, std)
    unassigned, groups = list(range(BITS)), []
    for positions in np.array_split(range(BITS), num_parts):
        group = []
        for _ in positions:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, indexed by part and code.

    A threshold t uses t + 1 units, and the units across all parts must sum to `distance + 1`.
    """
    _, num_options, num_codes = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        candidates = [
            part_costs[: units + 1] + min_costs[units::-1]
            for units in range(num_options)
        ]
        choices.append(np.array([totals.argmin(axis=0) for totals in candidates]))
        min_costs = np.array([totals.min(axis=0) for totals in candidates])
    remaining = np.full(num_codes, num_options - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.insert(0, choice[remaining, np.arange(num_codes)])
        remaining = remaining - allocated[0]
    return np.array([remaining, *allocated]) - 1


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's indexed codes, which must be sorted ahead of the probes."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        buckets, tiles, is_probe, codes = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        starts, sizes = find_runs(changes(buckets) | changes(tiles))
        num_indexed = sizes - np.add.reduceat(is_probe, starts)
        carryover = [batch[starts[-1] : starts[-1] + num_indexed[-1]]]

        probes = codes[is_probe]
        offsets = starts.repeat(sizes)[is_probe]
        counts = num_indexed.repeat(sizes)[is_probe]
        a = b = codes[:0]
        for start, size in zip(
            *find_runs(changes(counts.cumsum() // CANDIDATES_PER_BATCH))
        ):
            chunk = slice(start, start + size)
            left = probes[chunk].repeat(counts[chunk])
            right = codes[concat_ranges(offsets[chunk], counts[chunk])]
            is_match = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            )
            a, b = build_star_edges(
                np.concatenate([a, left[is_match]]),
                np.concatenate([b, right[is_match]]),
            )
        yield pa.record_batch({"a": a, "b": b})


def _iter_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch["code"].to_numpy() for batch in batches)


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _split_into_segments(part: list[int]) -> list[list[int]]:
    return [
        bits.tolist()
        for bits in np.array_split(part, math.ceil(len(part) / HISTOGRAM_BITS))
    ]


def _rings(freqs: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of codes at exactly Hamming distance d from value v, indexed by [d, v]."""
    values = np.arange(len(freqs))
    rings = np.zeros((distance + 1, len(freqs)), np.float32)
    rings[0] = freqs
    for bit in range(len(freqs).bit_length() - 1):
        rings[1:] += rings[:-1, values ^ 1 << bit]
    return rings


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for codes in _iter_codes(batches):
        bits = (codes[:, None] >> np.arange(BITS) & 1).astype(float)
        counts = (bits.T @ bits).ravel().astype(np.int64)
        yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts})


def _count_segment_values(
    segments: list[list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for codes in _iter_codes(batches):
        for segment_idx, bits in enumerate(segments):
            values, counts = np.unique(_extract_bits(codes, bits), return_counts=True)
            yield pa.record_batch(
                {"cell": segment_idx << HISTOGRAM_BITS | values, "n": counts}
            )


def _collect_counts(counts: DataFrame, num_cells: int) -> np.ndarray:
    sums = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    dense = np.zeros(num_cells)
    dense[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return dense
