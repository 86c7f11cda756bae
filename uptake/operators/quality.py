"""Data quality checks. Each check returns its violations and passes if the result is empty."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.features import KEY, LABEL
from uptake.operators.mart import BAD_STATUSES
from uptake.operators.reshape import explode_records, prepend_literal_columns, union_all

# An HLL sketch with 2^14 buckets has a standard error below 1 percent.
_SKETCH_BITS = 14


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in `columns`, once per null column, with `column_name` prepended."""
    is_null = {name: F.col(name).isNull() for name in columns}
    null_columns = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in is_null.items()])
    )
    # The filter is pushed down to the scan, where Parquet statistics skip row groups without nulls.
    invalid_df = df.filter(reduce(or_, is_null.values()))
    return invalid_df.select(F.explode(null_columns).alias("column_name"), "*")


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `key_value` in the column, with its `row_count`."""
    return _value_counts(df, column, "key_value").filter(F.col("row_count") > 1)


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return each non-null `bad_value` that is not in `values`, with its `row_count`."""
    return _value_counts(df.filter(~F.col(column).isin(*values)), column, "bad_value")


def relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each foreign key missing from the parent as `missing_id`, with its `row_count`."""
    parent_keys = parent.select(F.col(key).alias("missing_id"))
    return _value_counts(child, foreign_key, "missing_id").join(
        parent_keys, "missing_id", "left_anti"
    )


def label_is_binary(mart: DataFrame) -> DataFrame:
    """Count rows with a null or non-binary label per account, as `failures`."""
    invalid_df = mart.filter(F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1))
    return invalid_df.groupBy(KEY).agg(F.count("*").alias("failures"))


def no_bad_loans(mart: DataFrame, loans: DataFrame) -> DataFrame:
    """Return mart accounts with bad loans, counting one failure per (mart row, bad loan) pair.

    Per-account counts are multiplied to avoid materializing the pairs.
    """
    bad_loan_counts = _value_counts(
        loans.filter(F.col("loan_status").isin(*BAD_STATUSES)), KEY, KEY
    )
    mart_counts = _value_counts(mart, KEY, KEY).withColumnRenamed(
        "row_count", "mart_rows"
    )
    return mart_counts.join(bad_loan_counts, KEY).select(
        KEY, (F.col("mart_rows") * F.col("row_count")).alias("failures")
    )


def label_audit(mart: DataFrame, loans: DataFrame) -> DataFrame:
    """Return per-account failures of both label checks, regardless of the labelling method."""
    return prepend_literal_columns(
        label_is_binary(mart), check_name="label_is_binary"
    ).unionByName(
        prepend_literal_columns(no_bad_loans(mart, loans), check_name="no_bad_loans")
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        prepend_literal_columns(
            df.agg(F.count("*").alias("row_count")), table_name=name
        )
        for name, df in tables.items()
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct first-column values, null cells and string characters per table."""

    def compute_totals(df: DataFrame) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        null_flags = [F.isnull(name).cast("int") for name in df.columns]
        lengths = [
            F.zeroifnull(F.length(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_ids"),
            F.zeroifnull(F.sum(sum(null_flags, zero))).alias("null_cells"),
            F.zeroifnull(F.sum(sum(lengths, zero))).alias("text_length"),
        )

    return union_all(
        prepend_literal_columns(compute_totals(df), table_name=name)
        for name, df in tables.items()
    )


def key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each key column.

    This takes one scan and shuffles only HLL sketches; an exact count would shuffle every key.
    """

    def build_count_exprs(column: str) -> dict:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))
        return {
            "column_name": column,
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(column),
            "distinct_estimate": F.least(estimate, F.count(column)),
        }

    return df.agg(explode_records(build_count_exprs(column) for column in columns))


def _value_counts(df: DataFrame, column: str, output_col: str) -> DataFrame:
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.groupBy(F.col(column).alias(output_col)).agg(
        F.count("*").alias("row_count")
    )
