"""Jobs that expose each preprocessing step between the mart and the model inputs."""

from pyspark.sql import DataFrame, SparkSession

from uptake.features import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
)
from uptake.operators import categories, preparation
from uptake.operators.preparation import filter_split
from uptake.warehouse import Warehouse
from uptake.workspace import checkpointed


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the 24 features in model order and the label.

    Missing numeric values are imputed with exact medians.
    """
    return preparation.impute_median(_features(spark, source, "*"))


def feature_medians(spark: SparkSession, source: str) -> DataFrame:
    """Return each numeric feature's missing value count and the exact median used to impute it."""
    return preparation.summarize_missing_values(
        _features(spark, source, *NUMERIC_FEATURES)
    )


def feature_medians_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each numeric feature's median in one pass, within a rank error of 0.1%."""
    mart = Warehouse(spark, source).propensity_mart
    return preparation.estimate_medians(preparation.select_features(mart))


def index_categories(spark: SparkSession, source: str) -> DataFrame:
    """Encode categorical features as integer indices in sorted value order; null maps to -1."""
    df = _features(spark, source, KEY, *CATEGORY_FEATURES)
    return categories.index_categories(df, categories.fit_vocabularies(df))


def stratified_split(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Assign accounts to a 60/20/20 train/cal/test split, stratified by label."""
    df = _features(spark, source, KEY, LABEL)
    return preparation.stratified_split(df, seed=seed).select(KEY, "split", LABEL)


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return the size and class balance of each split, and the class weights of both models."""
    return preparation.class_weights(stratified_split(spark, source))


def adoption_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute the adoption rate overall and for each value of the categorical and flag features."""
    return preparation.adoption_by_category(Warehouse(spark, source).propensity_mart)


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    """Standardize numeric and flag features to z-scores using only training set statistics."""
    columns = [*NUMERIC_FEATURES, *FLAG_FEATURES]
    df = preparation.cast_flags_to_double(
        preparation.stratified_split(feature_matrix(spark, source))
    )
    scales = preparation.fit_scales(filter_split(df, "train"), columns)
    return preparation.standardize(df, scales).select(KEY, "split", LABEL, *columns)


def one_hot_features(spark: SparkSession, source: str) -> DataFrame:
    """One-hot encode categorical features using vocabularies fitted on the training set."""
    df = preparation.stratified_split(
        _features(spark, source, KEY, LABEL, *CATEGORY_FEATURES)
    )
    encoded_df = categories.one_hot_encode(
        df, categories.fit_vocabularies(filter_split(df, "train"))
    )
    indicator_columns = [f"{name}_indicators" for name in CATEGORY_FEATURES]
    return encoded_df.select(KEY, "split", LABEL, *indicator_columns)


def _features(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Select and checkpoint mart columns to avoid recomputing them on each fitting pass."""
    mart = Warehouse(spark, source).propensity_mart
    return checkpointed(preparation.select_features(mart).select(*columns))
