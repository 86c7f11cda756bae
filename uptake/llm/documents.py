"""Conventions shared by all operators for document tables with `doc_id` and `text` columns.

- Null text is treated as an empty string.
- A document is identified by its id and text together. Duplicate rows are the same document and get
  the same result. Different texts with the same id, or with a null id, are different documents.
- Null ids sort last, and a hash of the text breaks ties.
- Other columns may have any name. An operator that passes them through overwrites any whose name
  matches one of its output columns.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.operators.skew import BROADCAST_ROWS, broadcast_if_small
from uptake.workspace import stored

# Composite key that identifies a document in intermediate tables.
KEY = ("id", "variant")
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key(names: Iterable[str] = KEY) -> list[Column]:
    """Return the two non-null columns that form a document's composite key."""
    doc_id = F.col("doc_id").cast("long")
    digest = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1)
    # The sign distinguishes a null id from the maximum id and makes it sort last.
    sign_mask = F.when(doc_id.isNull(), 0).otherwise(-1)
    parts = F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)), digest.bitwiseXOR(sign_mask)
    return [part.alias(name) for part, name in zip(parts, names)]


def site_key(*columns: str) -> Column:
    """Hash a host, or a host and path, into a fixed-width key. Null is a distinct value."""
    return F.sha2(
        F.to_json(F.array(*[F.col(name).cast("string") for name in columns])), 256
    )


def temp_column_names(docs: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `docs`."""
    prefix = "_"
    while any(name.startswith(prefix) for name in docs.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must have at most one row per `KEY`, onto the documents."""
    result_cols = [name for name in results.columns if name not in KEY]
    temp_names = dict(zip(results.columns, temp_column_names(docs, *results.columns)))
    join_keys = [temp_names[name] for name in KEY]
    joined = docs.select("*", *document_key(join_keys)).join(
        results.toDF(*temp_names.values()), join_keys, "left"
    )
    return joined.withColumns(
        {name: F.col(temp_names[name]) for name in result_cols}
    ).drop(*temp_names.values())


def exclude_documents(
    docs: DataFrame, keys: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Anti join the documents against `keys`, a materialized table with the `KEY` columns.

    Texts are shuffled (once) only if `drop_repeats` is set or `keys` is too large to broadcast.
    """
    join_keys = temp_column_names(docs, *KEY)
    excluded_keys = broadcast_if_small(
        keys.select(*KEY).toDF(*join_keys), BROADCAST_ROWS
    )
    keyed_docs = docs.select("*", *document_key(join_keys))
    if drop_repeats:
        keyed_docs = keyed_docs.dropDuplicates(join_keys)
    return keyed_docs.join(excluded_keys, join_keys, "left_anti").drop(*join_keys)


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per kept document, dropping duplicate rows.

    `keep_flags` has a `kept` flag and a `rows` count per `KEY`. It may omit kept documents that
    have only one row.
    """
    dropped_or_duplicated = stored(
        keep_flags.select(*KEY, "kept", "rows").filter("NOT kept OR rows > 1")
    )
    has_duplicates = not dropped_or_duplicated.filter("rows > 1").isEmpty()
    return exclude_documents(
        docs, dropped_or_duplicated.filter("NOT kept"), drop_repeats=has_duplicates
    )


def iter_values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow column to Python values, without copying the whole batch."""
    return (value.as_py() for value in column)
