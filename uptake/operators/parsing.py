"""Parse delimited lines into typed rows and infer their schemas."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.delimited import (
    STRICT_NUMBER_PATTERNS,
    parse_strict_number,
    split_fields,
    unquote,
)
from uptake.workspace import checkpointed

_REJECTED_COLUMNS = ("file_id", "file_name", "line_no", "line", "reason")
_VALUE_TYPES = ("empty", "integer", "decimal", "text")


class ParsedLines(NamedTuple):
    """The result of parsing. Every input line appears in exactly one of the two DataFrames."""

    accepted: DataFrame
    rejected: DataFrame


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], required: str | None = None
) -> ParsedLines:
    """Parse each line into `columns`, a mapping of names to types, using its file's header.

    Unknown fields are dropped; missing and empty fields become null. A line is rejected with a
    `reason` if its quoting is malformed, its field count differs from the header's, a numeric field
    fails strict parsing, or the `required` column is null.
    """
    text_cols = {name: f"_{name}_text" for name in columns}
    numeric_cols = [
        name for name, dtype in columns.items() if dtype in STRICT_NUMBER_PATTERNS
    ]
    numeric_exprs = {
        name: parse_strict_number(F.col(text_cols[name]), columns[name])
        for name in numeric_cols
    }
    text_exprs = [
        F.nullif(F.get("texts", position), F.lit(""))
        for position in range(len(columns))
    ]
    typed = (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumn("texts", _fields_in_order(list(columns)))
        .withColumn("texts", _unquote_fields(F.col("texts")))
        .withColumns(dict(zip(text_cols.values(), text_exprs)))
        .withColumns(
            {name: F.col(text_col) for name, text_col in text_cols.items()}
            | numeric_exprs
        )
    )

    reason = (
        F.when(F.col("header").isNull(), "broken_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.size("header"), "field_count")
    )
    for name in numeric_cols:
        reason = reason.when(
            F.isnotnull(text_cols[name]) & F.isnull(name), f"bad_{name}"
        )
    if required:
        reason = reason.when(F.col(required).isNull(), f"missing_{required}")

    # Both outputs need the parsed rows, and checkpointing is much cheaper than parsing twice.
    is_accepted = F.col("reason").isNull()
    parsed = checkpointed(
        typed.withColumn("reason", reason)
        .withColumns(
            {name: F.when(~is_accepted, F.col(name)) for name in ("file_name", "line")}
        )
        .select(*_REJECTED_COLUMNS, *columns)
    )
    return ParsedLines(
        parsed.filter(is_accepted).select("file_id", "line_no", *columns),
        parsed.filter(~is_accepted).select(*_REJECTED_COLUMNS),
    )


def infer_schemas(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count values by type for each file name and column, and infer a type that fits them all.

    Includes columns from files that have a header but no parseable lines.
    """
    tokenized = lines.select(
        "file_name", "header", split_fields(F.col("line")).alias("fields")
    )
    pairs = F.when(
        F.size("fields") == F.size("header"), F.arrays_zip("header", "fields")
    )
    fields = tokenized.select(
        "file_name", F.inline(pairs).alias("column_name", "field")
    )

    text = F.col("text")
    value_type = (
        F.when(text == "", "empty")
        .when(~text.rlike(STRICT_NUMBER_PATTERNS["double"]), "text")
        .when(parse_strict_number(text, "bigint").isNotNull(), "integer")
        .otherwise("decimal")
    )
    observed_types = fields.withColumn("text", unquote(F.col("field"))).select(
        "file_name", "column_name", value_type.alias("kind")
    )
    header_columns = headers.select(
        "file_name", F.explode("header").alias("column_name")
    )

    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when(F.col("decimal_count") > 0, "double")
        .when(F.col("integer_count") > 0, "bigint")
        .otherwise("string")
    )
    return (
        observed_types.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("file_name", "column_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in _VALUE_TYPES
            ]
        )
        .withColumn("inferred_type", inferred_type)
    )


def _fields_in_order(names: list[str]) -> Column:
    """Select fields by header name. Avoids a lambda, where the lookup would run without codegen."""
    positions = [F.array_position("header", name).cast("int") - 1 for name in names]
    return F.array(*[F.get("fields", position) for position in positions])


def _unquote_fields(fields: Column) -> Column:
    """Unquote each field of a line.

    A separate expression per column would generate a method too large for the JVM to JIT-compile,
    which runs several times slower.
    """
    return F.when(F.col("line").contains('"'), F.transform(fields, unquote)).otherwise(
        fields
    )
