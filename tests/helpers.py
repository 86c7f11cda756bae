"""Helpers for building test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from uptake.operators.reshape import constant_rows
from uptake.sources import filesystem
from uptake.sources.tables import SCHEMAS, table_path


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame from the given rows."""
    return constant_rows(spark, rows, schema)


def write_part(
    data_dir: Path | str, table: str, rows: Iterable[Sequence], part: int = 0
) -> None:
    """Write a Parquet part file to an input table, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row)) for row in rows]
    path = Path(table_path(str(data_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path / f"part-{part}.parquet")


def write_bank_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables, leaving those missing from `tables` empty."""
    for table in SCHEMAS:
        write_part(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same schema and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(
        result.collect(), [tuple(row.values()) for row in expected.to_pylist()]
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    """Snapshot the contents of all files under `directory` to detect later changes."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def list_outputs(output_dir: Path) -> list[str]:
    """List names in `output_dir`, excluding staged and replaced outputs (prefixed with `_`)."""
    return sorted(path.name for path in output_dir.glob("[!_]*"))


@contextmanager
def stopped_before(path_part: str):
    """Inject a failure just before the job writes a marker file whose path contains `path_part`."""
    write_text = filesystem.write_text

    def write_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if path_part in path:
            raise RuntimeError("stopped for the test")
        write_text(spark, path, text)

    with patch.object(filesystem, "write_text", write_or_fail):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped for the test"
        ):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
