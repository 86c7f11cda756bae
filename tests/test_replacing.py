"""Tests for atomic overwrites.

A failed or interrupted write must not lose previous output or expose a mix of two runs.
"""

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, create_df, stopped_before
from uptake.sources import exports, filesystem
from uptake.sources.tables import read_table, write_table, write_tables

TABLE_NAMES = ("first", "second")


def inject_failure(df):
    return df.filter(
        "assert_true(spark_partition_id() < 0, 'failed for the test') IS NULL"
    )


def write_run(spark, output_dir, run_number):
    write_tables(
        spark,
        dict.fromkeys(TABLE_NAMES, create_df(spark, "run int", (run_number,))),
        str(output_dir),
    )


def read_run_numbers(spark, output_dir):
    return [
        read_table(spark, str(output_dir), name).first().run for name in TABLE_NAMES
    ]


def test_task_failure_preserves_previous_table_and_export(spark, tmp_path):
    output_dir = str(tmp_path)
    df = create_df(spark, exports.FUNNEL.schema, (4, 3, 2, 1))
    for write_fn in (exports.FUNNEL.write, lambda *args: write_table(*args, "funnel")):
        write_fn(df, output_dir)
        with pytest.raises(PySparkException, match="failed for the test"):
            write_fn(inject_failure(df.repartition(2)), output_dir)
    assert_same_rows(exports.FUNNEL.read(spark, output_dir), df)
    assert_same_rows(read_table(spark, output_dir, "funnel"), df)
    assert not list((tmp_path / "_staging").iterdir())


def test_reading_output_of_failed_external_write_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="failed for the test"):
        inject_failure(spark.range(3)).write.parquet(f"{tmp_path}/bank_trans.parquet")
    with pytest.raises(OSError, match="partly written"):
        read_table(spark, str(tmp_path), "bank_trans")


def test_interruption_before_commit_marker_preserves_previous_run(spark, tmp_path):
    write_run(spark, tmp_path, 1)
    with stopped_before("_READY"):
        write_run(spark, tmp_path, 2)
    assert read_run_numbers(spark, tmp_path) == [1, 1]


@pytest.mark.parametrize("moves", range(4))
def test_interruption_after_commit_marker_exposes_complete_new_run(
    spark, tmp_path, monkeypatch, moves
):
    write_run(spark, tmp_path, 1)
    remaining_moves = [filesystem.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(filesystem, "move", lambda *args: remaining_moves.pop()(*args))
        write_run(spark, tmp_path, 2)
    assert read_run_numbers(spark, tmp_path) == [2, 2]
    assert (
        len(
            {
                spark.read.parquet(str(path)).first()
                for path in tmp_path.glob("*.parquet")
            }
        )
        <= 1
    )

    write_table(create_df(spark, "run int", (3,)), str(tmp_path), "second")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}.parquet").first()[0]
        for name in TABLE_NAMES
    ] == [2, 3]
    archived_df = spark.read.parquet(
        *map(str, tmp_path.glob("_replaced/*/second.parquet"))
    )
    assert_same_rows(archived_df, [(1,), (2,)])
