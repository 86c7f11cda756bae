"""Tests for imputation, stratified splitting, feature scaling and categorical encoding."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, run_sql
from uptake.definitions import get_definition_sql
from uptake.features import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
)
from uptake.operators import categories, preparation
from uptake.operators.order_statistics import SORT_LIMIT
from uptake.plans import preparation as jobs


def create_labelled_accounts(spark, num_negatives, num_positives):
    label = (F.col("id") < num_positives).cast("int")
    return spark.range(num_negatives + num_positives).select(
        F.col("id").alias(KEY), label.alias(LABEL)
    )


def test_imputed_median_is_mean_of_middle_values(spark):
    df = create_df(
        spark, "x double, y double", *[(x, None) for x in (1.0, 2.0, 3.0, 10.0, None)]
    )
    imputed_df = preparation.impute_median(df, ["x", "y"])
    assert_same_rows(imputed_df, [(x, None) for x in (1.0, 2.0, 3.0, 10.0, 2.5)])
    imputed_from_subset_df = preparation.impute_median(
        df, ["x"], fit_on=df.where("x > 2")
    )
    assert imputed_from_subset_df.where("x = 6.5").count() == 1


def test_approx_medians_are_within_rank_error_tolerance(spark, sample):
    mart = run_sql(sample, get_definition_sql("propensity_mart"))
    estimates = jobs.feature_medians_approx(spark, sample).collect()
    assert [row.feature for row in estimates] == list(NUMERIC_FEATURES)
    for feature, count, median in estimates:
        values = np.sort(mart[feature].drop_null())
        lower_bound = values[int(0.499 * count) - 1]
        upper_bound = values[int(np.ceil(0.501 * count))]
        assert (
            count == len(values) and lower_bound - 1e-9 <= median <= upper_bound + 1e-9
        )


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, (0, 0, 0)), (1, (1, 0, 0)), (2, (1, 1, 0)), (3, (1, 1, 1)), (13, (7, 3, 3))],
)
def test_split_sizes_are_exact_in_each_class(spark, size, expected):
    split_df = preparation.stratified_split(create_labelled_accounts(spark, 1000, size))
    split_sizes = Counter((row[LABEL], row.split) for row in split_df.collect())
    assert tuple(split_sizes[1, name] for name in ("train", "cal", "test")) == expected
    assert tuple(split_sizes[0, name] for name in ("train", "cal", "test")) == (
        600,
        200,
        200,
    )


def test_split_sizes_are_exact_when_class_exceeds_sort_limit(spark):
    split_df = preparation.stratified_split(
        create_labelled_accounts(spark, 4 * SORT_LIMIT + 3, 0)
    )
    one_fifth = 4 * SORT_LIMIT // 5
    expected = [
        ("train", 3 * one_fifth + 1),
        ("cal", one_fifth + 1),
        ("test", one_fifth + 1),
    ]
    assert_same_rows(split_df.groupBy("split").count(), expected)


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    accounts_df = create_labelled_accounts(spark, 4000, 1000)
    split_df = preparation.stratified_split(accounts_df)
    assert_same_rows(split_df, preparation.stratified_split(accounts_df.repartition(3)))
    assert set(split_df.collect()) != set(
        preparation.stratified_split(accounts_df, seed=1).collect()
    )
    for _, mean_id in split_df.groupBy("split").avg(KEY).collect():
        assert mean_id == pytest.approx(2500, abs=150)


def test_z_scores_use_training_set_statistics(spark, sample):
    columns = [*NUMERIC_FEATURES, *FLAG_FEATURES]
    result_pdf = (
        jobs.standardize_features(spark, sample).toPandas().set_index(KEY).sort_index()
    )
    matrix_pdf = run_sql(sample, get_definition_sql("feature_matrix")).to_pandas()
    features_pdf = (
        matrix_pdf.set_index(KEY).sort_index()[columns].astype(float).fillna(0.0)
    )
    train_pdf = features_pdf[result_pdf.split == "train"]
    expected_pdf = (features_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)
    np.testing.assert_allclose(result_pdf[columns], expected_pdf, atol=1e-9)


def test_constant_columns_are_centred_and_all_null_columns_stay_null(spark):
    schema = "constant double, absent double"
    train_df = create_df(spark, schema, *[(0.1, None)] * 7)
    scales = preparation.fit_scales(train_df, train_df.columns)
    scaled_df = preparation.standardize(
        create_df(spark, schema, (0.1, None), (2.1, None)), scales
    )
    assert scaled_df.collect() == [(0.0, None), (2.0, None)]


@pytest.mark.parametrize("inline_values", [2, 100], ids=["joined", "inline"])
def test_index_and_one_hot_encodings_use_code_point_order(spark, inline_values):
    values = ["B", "a", "a ", "\uffee", "\U0001f4b3", None]
    schema = "account_id bigint, kind string, plain string"
    train_df = create_df(
        spark, schema, *[(n, value, "x") for n, value in enumerate(values)]
    )
    df = train_df.union(create_df(spark, schema, (6, "unseen", None)))
    vocabularies = categories.fit_vocabularies(
        train_df, ["kind", "plain"], inline_values
    )

    indexed_df = categories.index_categories(df, vocabularies).select(KEY, "kind_code")
    assert_same_rows(indexed_df, enumerate([0, 1, 2, 3, 4, -1, -1]))
    assert_same_rows(
        categories.one_hot_encode(df, vocabularies).select(
            KEY, "kind_indicators", "plain_indicators"
        ),
        [(n, [int(n == index) for index in range(6)], [int(n < 6)]) for n in range(7)],
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_one_hot_encoding_covers_training_categories(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mart_by_key = {
        row[KEY]: row
        for row in run_sql(data_dir, get_definition_sql("propensity_mart")).to_pylist()
    }
    encoded_rows = jobs.one_hot_features(spark, data_dir).collect()
    assert len(encoded_rows) == len(mart_by_key)
    for feature in CATEGORY_FEATURES:
        train_categories = {
            mart_by_key[row[KEY]][feature]
            for row in encoded_rows
            if row.split == "train"
        }
        vocabulary = sorted(train_categories, key=lambda value: (value is None, value))
        for row in encoded_rows:
            category = mart_by_key[row[KEY]][feature]
            assert row[f"{feature}_indicators"] == [
                int(value == category) for value in vocabulary
            ]
