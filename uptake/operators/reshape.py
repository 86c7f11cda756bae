"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_REPEATS_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prepend_literal_columns(rows: DataFrame, **literals: Any) -> DataFrame:
    """Prepend literal columns, e.g. to identify each row's source in a union."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def concat_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    unioned = union_all([left, right])
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator column that emits one row per record. Values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def constant_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or fitted parameters without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts last by `order_by` (nulls first).

    Unlike a window, this uses partial aggregation before the shuffle, so a hot key contributes
    only one row per map task.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("last")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "last.*").select(rows.columns)
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match `keys` on all of its columns, using a null-safe semi join."""
    return _null_safe_join(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in `keys`, the complement of `semi_join_keys`."""
    return _null_safe_join(rows, keys, "left_anti")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are chunked and repartitioned first, so no task generates all copies of a row.
    """
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_REPEATS_PER_CHUNK))
    chunks = rows.filter(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(_REPEATS_PER_CHUNK))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*[f"_key_{name}" for name in keys.columns])
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(renamed_keys, join_conditions, how)
