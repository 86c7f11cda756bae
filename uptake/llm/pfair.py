"""Pfair scheduling for any number of streams, computed in parallel over runs of consecutive slots.

Block j (zero-based) of a stream with weight w is released at slot floor(j / w) and must be scheduled
before slot ceil((j + 1) / w). Each slot takes the released block with the earliest deadline. After
any t slots, each stream's block count differs from w * t by less than one (Baruah et al. 1996).

A run only needs to know which blocks are pending when it starts. The backlog, the number of blocks
pending before a slot, depends only on the weights. At each backlog minimum, blocks have been
scheduled in deadline order until that many remain. The first pass therefore finds the minima, and
the second computes the exact schedule.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import num_shuffle_partitions
from uptake.workspace import stored

# Minimum slots per run. Shorter runs don't justify a separate task.
MIN_RUN = 50_000
BATCH_ROWS = 20_000
SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot")


def build_pfair_schedule(streams: DataFrame, num_slots: int) -> DataFrame:
    """Return the `stream` and `SCHEDULE_COLUMNS` for each of the first `num_slots` slots.

    `streams` is a materialized DataFrame of `stream` and integer `share`. Deadline ties are broken by
    stream name. Each run reads every share, so the run length is at least the number of streams to
    keep the total work linear.
    """
    spark = streams.sparkSession
    run_length = max(
        MIN_RUN, streams.count(), -(-num_slots // num_shuffle_partitions(spark))
    )
    num_runs = max(-(-num_slots // run_length), 1)
    runs = F.broadcast(
        spark.range(num_runs, numPartitions=1).select(F.col("id").alias("run"))
    )
    shares = streams.select("stream", "share").crossJoin(runs)

    def map_runs(df: DataFrame, func, schema: str) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                table = pa.Table.from_batches(buffered)
                start = table["run"][0].as_py() * run_length
                run_shares = (
                    table.select(["stream", "share"]).drop_null().sort_by("stream")
                )
                yield from func(
                    table, run_shares, start, min(start + run_length, num_slots)
                )

        return df.repartitionById(num_runs, F.col("run").cast("int")).mapInArrow(
            process_partition, schema
        )

    def find_run_minima(
        _, run_shares: pa.Table, start: int, stop: int
    ) -> Iterator[pa.RecordBatch]:
        minima = find_backlog_minima(run_shares["share"].to_pylist(), start, stop)
        yield pa.record_batch(list(map(list, zip(*minima))), ["slot", "backlog"])

    def schedule_run(
        table: pa.Table, run_shares: pa.Table, start: int, stop: int
    ) -> Iterator[pa.RecordBatch]:
        minima = zip(
            *table.select(["slot", "backlog"]).drop_null().to_pydict().values()
        )
        names = run_shares["stream"].combine_chunks()
        rows = iter_pfair_slots(run_shares["share"].to_pylist(), start, stop, minima)
        while batch := list(islice(rows, BATCH_ROWS)):
            indices, *columns = map(list, zip(*batch))
            yield pa.record_batch(
                [names.take(indices), *columns], ["stream", *SCHEDULE_COLUMNS]
            )

    prior_minima = stored(
        map_runs(shares, find_run_minima, "slot long, backlog long")
        .join(runs, F.col("slot") <= F.col("run") * run_length)
        .groupBy("run", "backlog")
        .agg(F.max("slot").alias("slot"))
    )
    schema = ", ".join(
        ["stream string", *(f"{name} long" for name in SCHEDULE_COLUMNS)]
    )
    return map_runs(
        shares.unionByName(prior_minima, allowMissingColumns=True), schedule_run, schema
    )


def find_backlog_minima(
    shares: Sequence[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Return (slot, backlog) for each strict suffix minimum of the backlog in (`start`, `stop`]."""
    total = sum(shares)
    prior_arrivals = 0
    arrivals = [0] * (stop - start)
    for share in shares:
        start_block = -(-start * share // total)
        stop_block = -(-stop * share // total)
        prior_arrivals += start_block
        for block in range(start_block, stop_block):
            arrivals[block * total // share - start] += 1
    slots = np.arange(start + 1, stop + 1)
    backlog = prior_arrivals + np.cumsum(arrivals) - slots
    suffix_min = np.minimum.accumulate(backlog[::-1])[::-1]
    is_minimum = np.append(backlog[:-1] < suffix_min[1:], True)
    return list(zip(slots[is_minimum].tolist(), backlog[is_minimum].tolist()))


def iter_pfair_slots(
    shares: Sequence[int], start: int, stop: int, minima: Iterable[tuple[int, int]] = ()
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each slot's stream index and `SCHEDULE_COLUMNS`, given backlog minima up to `start`."""
    total, num_streams = sum(shares), len(shares)
    scheduled = _count_scheduled_blocks(shares, start, minima)
    # Each heap entry encodes a slot and a stream index as a single integer.
    unreleased = sorted(
        scheduled[i] * total // share * num_streams + i
        for i, share in enumerate(shares)
    )
    released = []
    for slot in range(start, stop):
        while unreleased and unreleased[0] // num_streams <= slot:
            i = heapq.heappop(unreleased) % num_streams
            heapq.heappush(
                released, -(-(scheduled[i] + 1) * total // shares[i]) * num_streams + i
            )
        deadline, i = divmod(heapq.heappop(released), num_streams)
        yield i, scheduled[i], scheduled[i] * total // shares[i], deadline, slot
        scheduled[i] += 1
        heapq.heappush(unreleased, scheduled[i] * total // shares[i] * num_streams + i)


def _count_scheduled_blocks(
    shares: Sequence[int], start: int, minima: Iterable[tuple[int, int]]
) -> list[int]:
    """Count each stream's blocks before `start`: those already due, plus one if scheduled early."""
    total, num_streams = sum(shares), len(shares)
    scheduled = [start * share // total for share in shares]
    unreleased = sorted(
        scheduled[i] * total // share * num_streams + i
        for i, share in enumerate(shares)
    )
    released = []
    for slot, backlog in sorted(minima):
        while unreleased and unreleased[0] // num_streams < slot:
            i = heapq.heappop(unreleased) % num_streams
            heapq.heappush(
                released, -(-(scheduled[i] + 1) * total // shares[i]) * num_streams + i
            )
        while len(released) > backlog:
            scheduled[heapq.heappop(released) % num_streams] += 1
    return scheduled
