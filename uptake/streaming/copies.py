"""Streaming detection of duplicate postings, however far apart they arrive.

The streaming state holds a count per `trans_id`. Unlike `dropDuplicates`, a count is partially
aggregated before the shuffle, so a heavily duplicated posting can't overload a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators.reshape import union_all
from uptake.streaming.runner import Pace, run_stream
from uptake.workspace import checkpointed


def run_stream_with_duplicate_counts(
    postings: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    settings: Pace,
) -> None:
    """Run a stream of postings like `run_stream`, deduplicating each batch by `trans_id`.

    `copies` counts a posting's occurrences in the current batch, and `earlier_copies` counts its
    occurrences in all previous batches.
    """
    total = F.col("total_copies")
    details = F.struct(*postings.drop("trans_id").columns)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy("trans_id").agg(
            F.first(F.when(total.isNull(), details), ignorenulls=True).alias("details"),
            F.count_if(total.isNull()).alias("copies"),
            F.zeroifnull(F.max(total) - F.count_if(total.isNull())).alias(
                "earlier_copies"
            ),
        )
        # Materialize the batch even if `handler` would skip it; otherwise the state isn't updated.
        materialized = checkpointed(deduplicated)
        handler(
            materialized.select("trans_id", "details.*", "copies", "earlier_copies"),
            batch_id,
        )

    # After the union, each batch holds its postings plus the running count of each duplicated id.
    totals = postings.groupBy("trans_id").agg(F.count("*").alias("total_copies"))
    stream = union_all([postings, totals.filter(total > 1)])
    run_stream(stream, process_batch, checkpoint_path, settings, output_mode="update")
