"""Small test corpora. All texts, hosts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df
from uptake.llm.queries import get_definition_sql

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "data",
    "count",
    "size",
    "start",
    "words",
    "code",
    "bucket",
    "rows",
    "name",
    "value",
    "place",
    "stream",
    "host",
    "KEPT",
    "slot",
    "labels",
    "spans",
    "_id",
    "_salt",
    "_new",
    "__place",
    "_found",
    "a.b",
    "two words",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words, distinct for each seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 17 + [", ", ". ", ".\n"]) for word in words
    ).strip()


LONG_TEXT = generate_text(0, 30_000)
# Covers nulls in every column, empty and long texts, duplicate rows and IDs, extreme IDs and Unicode.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "en", "a"),
    (2, generate_text(1, 80), "en", "b"),
    (3, None, None, None),
    (4, "", "en", "a"),
    (5, " \t\n\x0b\x0c\r", "en", "a"),
    (6, "One", "en", "b"),
    (7, "two WORDS", None, "b"),
    (8, generate_text(8, 70), "de", None),
    (8, generate_text(8, 70), "de", None),
    (9, generate_text(9, 60), "en", "a"),
    (9, generate_text(10, 60), "en", "a"),
    (None, generate_text(11, 60), "en", "a"),
    (None, generate_text(1, 80), "fr", "b"),
    (12, "Ünï\u00a0cödé \U0001f600\u2028İ \x00 \x1f" * 12, "fr", "b"),
    (13, LONG_TEXT, "en", "a"),
    (14, LONG_TEXT[:-1] + "?", "en", "b"),
    (-(2**63), "la " * 400, "es", "a"),
    (2**63 - 1, "x" * 1_000, "es", ""),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls."""
    return create_df(spark, DOCUMENT_SCHEMA, *[(*row, None, None)[:4] for row in rows])


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` with each conflicting column set to its own name."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_other_columns_intact(rows: Sequence, replaced: Sequence[str] = ()) -> None:
    """Assert that all conflicting columns are unchanged, except those in `replaced`."""
    for row in rows:
        assert all(
            row[name] == name
            for name in CONFLICTING_COLUMNS
            if name.lower() not in replaced
        )


def assert_matches_named_sql(
    result: DataFrame, query_name: str, **tables: DataFrame
) -> None:
    """Assert that `result` matches the named SQL query over `tables` on that query's columns."""
    with duckdb.connect() as connection:
        for table, df in tables.items():
            connection.register(table, df.toArrow())
        expected = connection.sql(get_definition_sql(query_name))
        assert_same_rows(result.select(expected.columns), expected.fetchall())
