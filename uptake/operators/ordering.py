"""Compute global ranks and running totals without moving all rows into one window partition.

Rows are range-partitioned by the sort order. Each range is numbered or summed independently, then
offset by the totals of the preceding ranges. The data is checkpointed because it is read more than
once.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.numbers import long_array_literal
from uptake.operators.skew import BROADCAST_ROWS, broadcast_if_small
from uptake.session import num_shuffle_partitions
from uptake.workspace import checkpointed

BUCKETS_PER_TASK = 16
MAX_BUCKETS = 50_000


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Prepend `rank_col`, a consecutive 1-based row number in the given sort order."""
    # The ids are consecutive within a partition.
    partitioned = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset_array = long_array_literal(
        offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        (F.col("_id") + offset_array[F.col("_range")]).alias(rank_col), *df.columns
    )


def with_running_totals(
    df: DataFrame, order_col: str, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add `running_<col>`, in descending `order_col` order, and `total_<col>` for `count_cols`.

    Both are computed per group, and `order_col` must be unique within each group. Rows are shuffled
    once, by group and by a bucket with fixed quantile boundaries. Using many buckets per task keeps
    the tasks balanced.
    """
    input_df = checkpointed(df)
    num_buckets = min(
        BUCKETS_PER_TASK * num_shuffle_partitions(df.sparkSession), MAX_BUCKETS
    )
    [cuts] = input_df.agg(
        quantiles(F.col(order_col).cast("double"), num_buckets)
    ).first()
    splits = sorted({-math.inf, *(cuts or [0.0]), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_bucket"
    ).transform(input_df)
    keyed = bucketed.withColumn(
        "_slice", F.struct(*by, F.col("_bucket").cast("int").alias("no"))
    )

    group_window = Window.partitionBy(*[f"_slice.{name}" for name in by]).orderBy(
        F.desc("_slice.no")
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = checkpointed(
        keyed.groupBy("_slice")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            "_slice",
            *[
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in count_cols
            ],
            *[
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in count_cols
            ],
        )
    )

    running_window = Window.partitionBy("_slice").orderBy(F.desc(order_col))
    running_totals = [
        (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
            f"running_{name}"
        )
        for name in count_cols
    ]
    total_cols = [f"total_{name}" for name in count_cols]
    joined = keyed.join(broadcast_if_small(offsets, BROADCAST_ROWS), "_slice")
    return joined.select(*df.columns, *running_totals, *total_cols)


def quantiles(column: Column | str, num_buckets: int) -> Column:
    """Build an aggregate of approximate equal-frequency bucket bounds, including min and max."""
    # Use a SQL expression, because passing a list would take thousands of Py4J calls.
    probabilities = F.expr(
        f"array({', '.join(f'{step / num_buckets}D' for step in range(num_buckets + 1))})"
    )
    return F.percentile_approx(column, probabilities, 10 * num_buckets)
