"""Prepare model inputs from the mart: imputation, splitting, class weighting and scaling."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.features import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
)
from uptake.operators.order_statistics import values_at_ranks
from uptake.operators.reshape import explode_records, prepend_literal_columns, union_all

# The sketch's relative rank error is 1 / accuracy, a tenth of the tolerance for estimated medians.
_MEDIAN_ACCURACY = 10_000


class Scale(NamedTuple):
    """Standardization parameters for a feature, applied as `(x - center) / spread`."""

    center: float | None
    spread: float


def select_features(mart: DataFrame) -> DataFrame:
    """Select the key, the features in model order and the label, if present.

    Numeric features are cast to double, and NaN is replaced with null.
    """
    numeric_exprs = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in NUMERIC_FEATURES
    ]
    label_cols = [LABEL] if LABEL in mart.columns else []
    return mart.select(
        KEY, *numeric_exprs, *CATEGORY_FEATURES, *FLAG_FEATURES, *label_cols
    )


def cast_flags_to_double(df: DataFrame) -> DataFrame:
    """Encode flag features as 1.0 for true and 0.0 for false or null."""
    return df.withColumns(
        {name: F.when(F.col(name), 1.0).otherwise(0.0) for name in FLAG_FEATURES}
    )


def exact_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, float | None]:
    """Return each column's median (mean of the two middle values), or None if it has no values."""
    middle_values = values_at_ranks(df, columns, lambda n: ((n + 1) // 2, n // 2 + 1))
    return {
        name: None if low is None else (low + high) / 2
        for name, (low, high) in middle_values.items()
    }


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each given column with its fill value, unless that value is None."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(fill_values[name])) for name in fill_values}
    )


def impute_median(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_FEATURES,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Impute nulls with exact medians computed from `fit_on`, which defaults to `df`."""
    return fill_nulls(df, exact_medians(df if fit_on is None else fit_on, columns))


def summarize_missing_values(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return each column's non-null count, null count, minimum, exact median and maximum."""
    return df.agg(
        explode_records(
            {
                "feature": name,
                "value_count": F.count(name),
                "null_count": F.count("*") - F.count(name),
                "min_value": F.min(name),
                "median_value": F.lit(median).cast("double"),
                "max_value": F.max(name),
            }
            for name, median in exact_medians(df, columns).items()
        )
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Approximate each column's median in a single pass, with a rank error of at most 0.1%."""
    return df.agg(
        explode_records(
            {
                "feature": name,
                "value_count": F.count(name),
                "median_value": F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY),
            }
            for name in columns
        )
    )


def stratified_split(
    df: DataFrame,
    test_fraction: float = 0.20,
    cal_fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Add a `split` column with the value `test`, `cal` or `train`, stratified by label.

    In each class, `test_fraction` of the rows go to `test` and `cal_fraction` of the rest to `cal`.
    Accounts are assigned in order of a seeded hash of their key, and the split sizes are exact.
    Only the threshold hashes are looked up, which avoids a full sort or shuffle, and the result
    depends only on the keys, labels and seed.
    """

    def get_threshold_ranks(class_size: int) -> tuple[int, int]:
        test_size = _fraction_to_count(class_size, test_fraction)
        return test_size, test_size + _fraction_to_count(
            class_size - test_size, cal_fraction
        )

    # This hash is collision-free on 64-bit keys, so no two accounts tie at a threshold.
    key_hash = F.xxhash64(F.lit(seed), KEY)
    class_hashes = {
        f"class_{label}": F.when(F.col(LABEL) == label, key_hash) for label in (0, 1)
    }
    thresholds = values_at_ranks(
        df.withColumns(class_hashes), list(class_hashes), get_threshold_ranks
    )
    holdout_exprs = [
        F.when(class_hashes[name] <= F.lit(test_end), "test").when(
            class_hashes[name] <= F.lit(cal_end), "cal"
        )
        for name, (test_end, cal_end) in thresholds.items()
    ]
    return df.withColumn("split", F.coalesce(*holdout_exprs, F.lit("train")))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split)


def class_balance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the account count, adopter count and adoption rate, overall or per group."""
    return (
        df.groupBy(*by)
        .agg(
            F.count(KEY).alias("accounts"),
            F.count_if(F.col(LABEL) == 1).alias("adopters"),
        )
        .withColumn("adoption_rate", F.try_divide("adopters", "accounts"))
    )


def adoption_by_category(
    mart: DataFrame, features: Sequence[str] = (*CATEGORY_FEATURES, *FLAG_FEATURES)
) -> DataFrame:
    """Compute the class balance per feature value, plus an `all` row for the whole mart."""
    values = {"all": "all"} | {name: F.col(name).cast("string") for name in features}
    unpivot_expr = explode_records(
        {"feature": name, "feature_value": value} for name, value in values.items()
    )
    # This placeholder adds nothing to the counts, but keeps the `all` row when the mart is empty.
    placeholder = prepend_literal_columns(
        mart.sparkSession.range(1), feature="all", feature_value="all"
    )
    unpivoted = union_all([mart.select(unpivot_expr, KEY, LABEL), placeholder])
    return class_balance(unpivoted, by=["feature", "feature_value"])


def baseline_weight(negatives: Column, positives: Column) -> Column:
    """Return a class-balanced sample weight, normalized to a mean of 1."""
    class_size = F.when(F.col(LABEL) == 1, positives).otherwise(negatives)
    return F.try_divide(negatives + positives, 2 * class_size)


def tree_weight(negatives: Column, positives: Column) -> Column:
    """Return a class-balanced sample weight, where negative examples have weight 1."""
    return F.when(F.col(LABEL) == 1, F.try_divide(negatives, positives)).otherwise(1.0)


def class_weights(df: DataFrame) -> DataFrame:
    """Return class counts and shares per split, with both models' weights for the train split."""
    split_window = Window.partitionBy("split")
    negatives, positives = (
        F.sum(F.when(F.col(LABEL) == label, F.col("row_count")).otherwise(0)).over(
            split_window
        )
        for label in (0, 1)
    )
    is_train = F.col("split") == "train"
    return (
        df.groupBy("split", LABEL)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "class_share": F.col("row_count") / (negatives + positives),
                "baseline_weight": F.when(
                    is_train, baseline_weight(negatives, positives)
                ),
                "tree_weight": F.when(is_train, tree_weight(negatives, positives)),
            }
        )
    )


def fit_scales(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's mean and population stddev. Constant columns are only centered."""
    unpivoted = train_df.unpivot([], list(columns), "feature", "value")
    stats = unpivoted.groupBy("feature").agg(
        F.avg("value"), F.stddev_pop("value"), F.min("value"), F.max("value")
    )
    # Detect constant columns by min == max, since their computed stddev may be slightly above zero.
    return dict.fromkeys(columns, Scale(None, 1.0)) | {
        name: Scale(min_value, 1.0) if min_value == max_value else Scale(mean, stddev)
        for name, mean, stddev, min_value, max_value in stats.collect()
    }


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each column in `scales` with its z-score."""
    return df.withColumns(
        {
            name: (F.col(name) - F.lit(center)) / spread
            for name, (center, spread) in scales.items()
        }
    )


def _fraction_to_count(total: int, fraction: float) -> int:
    """Return `total * fraction` rounded half up to an integer, without floating-point error."""
    return math.floor(total * Fraction(str(fraction)) + Fraction(1, 2))
