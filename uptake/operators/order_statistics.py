"""Compute exact k-th smallest values of large columns without a full sort or shuffle.

Spark's exact `median` collects a column's distinct values in one task. Here a quantile sketch
proposes pivots near each target rank, exact counts identify the interval between pivots that
contains the rank, and the search continues in that interval. Each iteration shrinks it about 200x.
An interval is only collected and sorted once its exact count is at most `sort_limit`.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.operators.reshape import constant_rows

SORT_LIMIT = 50_000
_SKETCH_ACCURACY = 1_000


class _Interval(NamedTuple):
    """An open interval of a column's values, covering ranks `below + 1` through `upto`."""

    column: str
    low: float | None
    high: float | None
    below: int
    upto: int

    @property
    def size(self) -> int:
        return self.upto - self.below

    @property
    def values(self) -> Column:
        value = F.col(self.column)
        above_low = F.lit(True) if self.low is None else value > self.low
        below_high = F.lit(True) if self.high is None else value < self.high
        return F.when(above_low & below_high, value)


class _RankedPivot(NamedTuple):
    """A pivot with its exclusive (`below`) and inclusive (`upto`) cumulative counts."""

    value: float
    below: int
    upto: int


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks_fn: Callable[[int], Iterable[int]],
    sort_limit: int = SORT_LIMIT,
) -> dict[str, list]:
    """Return each numeric column's values at `ranks_fn(n)`, where n is its non-null count.

    Ranks are 1-based and ascending; out-of-range ranks give None. The columns must not contain
    NaN. Columns of the same type share a few scans of `df`, which should be cheap to read.
    """
    counts = _aggregate(df, {name: F.count(name) for name in columns})
    target_ranks = {name: list(ranks_fn(count)) for name, count in counts.items()}
    pending = defaultdict(set)
    for name, count in counts.items():
        for rank in target_ranks[name]:
            if 1 <= rank <= count:
                pending[_Interval(name, None, None, 0, count)].add(rank)

    results = {}
    while pending:
        to_sort = {
            interval: pending[interval]
            for interval in pending
            if interval.size <= sort_limit
        }
        to_narrow = {
            interval: pending[interval]
            for interval in pending
            if interval.size > sort_limit
        }
        results |= _select_ranks_by_sort(df, to_sort)
        pending = defaultdict(set)
        for interval, pivots in _compute_pivot_ranks(df, to_narrow).items():
            for rank in to_narrow[interval]:
                if matches := [
                    pivot for pivot in pivots if pivot.below < rank <= pivot.upto
                ]:
                    results[interval.column, rank] = matches[0].value
                else:
                    pending[_narrow_interval(interval, pivots, rank)].add(rank)
    return {
        name: [results.get((name, rank)) for rank in target_ranks[name]]
        for name in columns
    }


def bucketize_columns(
    df: DataFrame, cuts: Mapping[str, Sequence]
) -> Iterator[DataFrame]:
    """Unpivot numeric columns and bucket their values by distinct, ascending cut points.

    Yields one DataFrame per data type, with `column` (the column's index in `cuts`), `value` and
    `place` (the bucket). The bucket is 2k + 1 for a value equal to cut k (0-based), 2k between cuts
    k - 1 and k, and -1 for null. Uses binary search, so extra cut points add little cost.
    """
    columns_by_type = defaultdict(list)
    dtypes = dict(df.dtypes)
    for name in cuts:
        columns_by_type[dtypes[name]].append(name)

    value = F.col("value")
    cuts_below = F.col("passed")
    for dtype, names in columns_by_type.items():
        cut_arrays = [F.lit(list(cuts[name])).cast(f"array<{dtype}>") for name in names]
        column_cuts = F.get(F.array(*cut_arrays), "at")
        unpivoted = df.select(F.posexplode(F.array(*names)).alias("at", "value"))
        unpivoted = unpivoted.withColumn("passed", F.lit(0))
        for power in reversed(
            range(max(len(cuts[name]) for name in names).bit_length())
        ):
            probe = cuts_below + 2**power
            exceeds_cut = value > F.get(column_cuts, probe - 1)
            unpivoted = unpivoted.withColumn(
                "passed", F.when(exceeds_cut, probe).otherwise(cuts_below)
            )
        bucket = 2 * cuts_below + value.eqNullSafe(F.get(column_cuts, cuts_below)).cast(
            "int"
        )
        yield unpivoted.select(
            F.get(F.lit([list(cuts).index(name) for name in names]), "at").alias(
                "column"
            ),
            value,
            F.when(value.isNotNull(), bucket).otherwise(-1).alias("place"),
        )


def _select_ranks_by_sort(
    df: DataFrame, ranks_by_interval: Mapping[_Interval, set[int]]
) -> dict:
    bounds = _cut_points(
        {
            interval: {interval.low, interval.high} - {None}
            for interval in ranks_by_interval
        }
    )
    names, interval_rows = list(bounds), []
    for interval, ranks in ranks_by_interval.items():
        bucket = (
            0
            if interval.low is None
            else 2 * bounds[interval.column].index(interval.low) + 2
        )
        interval_rows.append(
            (names.index(interval.column), bucket, interval.below, sorted(ranks))
        )

    results, join_keys = {}, ["column", "place"]
    for bucketed in bucketize_columns(df, bounds):
        schema = "column int, place int, below bigint, ranks array<bigint>"
        intervals = F.broadcast(constant_rows(df.sparkSession, interval_rows, schema))
        rank_values = F.transform(
            "ranks", lambda rank: F.col("ordered")[rank - F.col("below") - 1]
        )
        selected = (
            bucketed.join(intervals.select(join_keys), join_keys)
            .groupBy(join_keys)
            .agg(F.sort_array(F.collect_list("value")).alias("ordered"))
            .join(intervals, join_keys)
            .select("column", "ranks", rank_values)
        )
        for column_index, ranks, values in selected.collect():
            results |= {
                (names[column_index], rank): value for rank, value in zip(ranks, values)
            }
    return results


def _compute_pivot_ranks(
    df: DataFrame, ranks_by_interval: Mapping[_Interval, set[int]]
) -> dict[_Interval, list[_RankedPivot]]:
    candidates = _aggregate(
        df,
        {
            interval: _propose_pivots(interval, ranks)
            for interval, ranks in ranks_by_interval.items()
        },
    )
    cuts, counts = _cut_points(candidates), Counter()
    for bucketed in bucketize_columns(df, cuts):
        for column_index, bucket, count in (
            bucketed.groupBy("column", "place").count().collect()
        ):
            counts[column_index, bucket] = count

    pivots = {}
    for column_index, (name, values) in enumerate(cuts.items()):
        cumulative = list(
            accumulate(
                counts[column_index, bucket] for bucket in range(2 * len(values))
            )
        )
        pivots[name] = list(
            map(_RankedPivot, values, cumulative[::2], cumulative[1::2])
        )
    return {
        interval: [pivot for pivot in pivots[interval.column] if pivot.value in values]
        for interval, values in candidates.items()
    }


def _cut_points(values_by_interval: Mapping[_Interval, Iterable]) -> dict[str, list]:
    """Merge the per-interval values into a sorted, deduplicated list for each column."""
    by_column = defaultdict(set)
    for interval, values in values_by_interval.items():
        by_column[interval.column].update(values)
    return {name: sorted(values) for name, values in by_column.items()}


def _propose_pivots(interval: _Interval, ranks: set[int]) -> Column:
    """Estimate pivots just below and above each rank, adding the minimum to guarantee progress."""
    steps = {
        round((rank - interval.below) / interval.size * _SKETCH_ACCURACY)
        for rank in ranks
    }
    # A two-step margin covers the rounding above and the sketch's one-step error.
    bounds = [
        (step + margin) / _SKETCH_ACCURACY for step in steps for margin in (-2, 2)
    ]
    probabilities = [min(1.0, max(0.0, bound)) for bound in bounds]
    pivots = F.percentile_approx(interval.values, probabilities, _SKETCH_ACCURACY)
    return F.array_append(pivots, F.min(interval.values))


def _narrow_interval(
    interval: _Interval, pivots: Sequence[_RankedPivot], rank: int
) -> _Interval:
    """Return the subinterval between the pivots that bracket `rank`. Pivots must be ascending."""
    for pivot in pivots:
        if rank <= pivot.below:
            return interval._replace(high=pivot.value, upto=pivot.below)
        interval = interval._replace(low=pivot.value, below=pivot.upto)
    return interval


def _aggregate(df: DataFrame, agg_exprs: Mapping) -> dict:
    """Evaluate aggregate expressions in one pass and return the results under the same keys."""
    if not agg_exprs:
        return {}
    aliased = [expr.alias(f"_{index}") for index, expr in enumerate(agg_exprs.values())]
    return dict(zip(agg_exprs, df.agg(*aliased).first()))
