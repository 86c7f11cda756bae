"""Ordinal and one-hot encoding for categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.features import CATEGORY_FEATURES, KEY
from uptake.operators.ordering import with_rank
from uptake.operators.reshape import constant_rows
from uptake.operators.skew import salted_join

# Features up to this cardinality are encoded with an inline expression; larger ones use a join.
INLINE_VALUES = 500


@dataclass(frozen=True)
class Vocabulary:
    """A feature's distinct non-null values in code point order, and whether it contained nulls.

    `values` is a list for low-cardinality features. For high-cardinality ones, such as a code
    column polluted with free text, it is a lookup DataFrame of `_code` and value.
    """

    feature: str
    values: list[str] | DataFrame
    size: int
    has_null: bool

    @classmethod
    def of(
        cls, spark: SparkSession, feature: str, values: Sequence[str]
    ) -> "Vocabulary":
        """Build a vocabulary from known values in code point order, e.g. those in tree splits."""
        if len(values) <= INLINE_VALUES:
            return cls(feature, list(values), len(values), False)
        lookup_df = constant_rows(
            spark, list(enumerate(values)), f"_code int, {feature} string"
        )
        return cls(feature, lookup_df, len(values), False)

    def by_slot(self) -> list[str | None]:
        """Return the value at each one-hot index.

        Large vocabularies are collected to the driver, so check `slots` first.
        """
        values = self.values
        if not isinstance(values, list):
            values = [value for _, value in sorted(values.collect())]
        return values + [None] * self.has_null

    @property
    def slots(self) -> int:
        """One-hot vector size: one slot per value, plus a final slot for null if it was seen."""
        return self.size + self.has_null

    def with_code(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 0-based category index, or -1 for null and unseen values."""
        if isinstance(self.values, list):
            return df.withColumn(
                output_col, index_of(self.values, F.col(self.feature)) - 1
            )
        joined_df = salted_join(df, self.values, self.feature, spread_by=KEY)
        return joined_df.withColumn(output_col, F.coalesce("_code", F.lit(-1))).drop(
            "_code"
        )

    def with_slot(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's one-hot index, or `slots` for out-of-vocabulary values."""
        code = F.col(output_col)
        slot = F.when(code >= 0, code).when(F.col(self.feature).isNull(), self.size)
        return self.with_code(df, output_col).withColumn(
            output_col, slot.otherwise(self.slots)
        )


def index_of(values: Sequence[str], column: Column) -> Column:
    """Return the 1-based index of the column's value in `values`, or 0 if null or not found."""
    values_array = F.lit(list(values)).cast("array<string>")
    return F.zeroifnull(F.array_position(values_array, column)).cast("int")


def most_frequent_values(
    df: DataFrame, features: Sequence[str], limit: int
) -> dict[str, list[str | None]]:
    """Return each feature's top `limit` values, including null, by descending frequency."""
    frequency_window = Window.partitionBy("feature").orderBy(F.desc("count"), "value")
    ranked_df = (
        df.unpivot([], list(features), "feature", "value")
        .groupBy("feature", "value")
        .count()
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= limit)
    )
    top_rows = sorted(ranked_df.collect(), key=lambda row: row.rank)
    return {
        name: [row.value for row in top_rows if row.feature == name]
        for name in features
    }


def fit_vocabularies(
    df: DataFrame,
    features: Sequence[str] = CATEGORY_FEATURES,
    inline_limit: int = INLINE_VALUES,
) -> list[Vocabulary]:
    """Build the full vocabulary of each feature in `df`, regardless of cardinality."""
    vocabularies = []
    for name, top_values in most_frequent_values(
        df, features, inline_limit + 1
    ).items():
        if len(top_values) <= inline_limit:
            values = sorted(value for value in top_values if value is not None)
            vocabularies.append(
                Vocabulary(name, values, len(values), None in top_values)
            )
        else:
            ranked_df = with_rank(df.select(name).dropna().distinct(), [name], "_code")
            lookup_df = ranked_df.withColumn("_code", (F.col("_code") - 1).cast("int"))
            has_null = not df.filter(F.col(name).isNull()).isEmpty()
            vocabularies.append(
                Vocabulary(name, lookup_df, lookup_df.count(), has_null)
            )
    return vocabularies


def index_categories(df: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add `<feature>_code` for each vocabulary."""
    for vocabulary in vocabularies:
        df = vocabulary.with_code(df, f"{vocabulary.feature}_code")
    return df


def one_hot_encode(df: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add a one-hot `<feature>_indicators` array per vocabulary; unseen values get all zeros."""
    for vocabulary in vocabularies:
        output_col = f"{vocabulary.feature}_indicators"
        size = vocabulary.slots
        one_hot = F.array_insert(
            F.array_repeat(F.lit(0), size), F.col(output_col) + 1, F.lit(1)
        )
        df = vocabulary.with_slot(df, output_col).withColumn(
            output_col, F.slice(one_hot, 1, size)
        )
    return df
