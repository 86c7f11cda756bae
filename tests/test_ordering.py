"""Tests that distributed ranks, running totals and order statistics match a global sort."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df
from uptake.operators.order_statistics import values_at_ranks
from uptake.operators.ordering import with_rank, with_running_totals
from uptake.session import session_settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE partition coalescing so small test inputs span multiple range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_ranks_are_consecutive_across_partitions_with_many_ties(spark):
    rng = random.Random(2)
    rows = [(n, 0.5 if n % 2 else rng.random()) for n in range(2000)]
    ranked_df = with_rank(
        create_df(spark, "id int, score double", *rows), [F.desc("score"), "id"], "rank"
    )

    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert ranked_df.collect() == [
        (rank, *row) for rank, row in enumerate(expected, start=1)
    ]
    assert (
        max(
            row[1]
            for row in ranked_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


def test_with_rank_handles_empty_input(spark):
    ranked_df = with_rank(create_df(spark, "id int"), ["id"], "rank")
    assert (
        ranked_df.dtypes == [("rank", "bigint"), ("id", "int")] and ranked_df.isEmpty()
    )


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(3)
    groups = ["large"] * 8 + ["small", None]
    df = create_df(
        spark,
        "kind string, place int, n bigint",
        *[(rng.choice(groups), position, rng.randrange(9)) for position in range(1500)],
    )
    window = Window.partitionBy("kind")
    assert_same_rows(
        with_running_totals(df, "place", ["n"], by=["kind"]),
        df.select(
            "*",
            F.sum("n").over(window.orderBy(F.desc("place"))),
            F.sum("n").over(window),
        ),
    )


@pytest.mark.parametrize("sort_limit", [3, 100_000])
def test_values_at_ranks_are_exact(spark, sort_limit):
    rng, num_rows = random.Random(4), 20_000
    columns = {
        "spread": [
            rng.lognormvariate(0, 20) * rng.choice([-1, 1]) for _ in range(num_rows)
        ],
        "tied": [rng.choice([0.0, 0.0, None, rng.random()]) for _ in range(num_rows)],
        "two_values": [float(n % 2) for n in range(num_rows)],
        "absent": [None] * num_rows,
        "beyond_double_precision": [2**62 + rng.randrange(4) for _ in range(num_rows)],
    }
    schema = ", ".join(
        f"{name} {'bigint' if 'beyond' in name else 'double'}" for name in columns
    )
    df = create_df(spark, schema, *zip(*columns.values())).repartition(4)

    def get_ranks(count):
        return [0, 1, count // 2, count // 2 + 1, 9 * count // 10, count, count + 1]

    actual = values_at_ranks(df, list(columns), get_ranks, sort_limit)
    for name, values in columns.items():
        value_by_rank = dict(
            enumerate(sorted(value for value in values if value is not None), start=1)
        )
        assert actual[name] == [
            value_by_rank.get(rank) for rank in get_ranks(len(value_by_rank))
        ]
