"""Query plan tests for large and skewed data, run with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, get_physical_plan
from uptake.cli import discover_jobs
from uptake.operators import parsing
from uptake.operators.calibration import Calibration
from uptake.operators.reshape import repeat_rows
from uptake.operators.scoring import scored_accounts
from uptake.operators.scoring_model import ScoringModel
from uptake.operators.skew import with_membership_flag, find_hot_keys, salted_join
from uptake.session import session_settings
from uptake.sources.deliveries import file_lines
from uptake.sources.models import read_trees
from uptake.sources.tables import LEDGER_FEED, read_table
from uptake.warehouse import Warehouse

ROWS = 30_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("crowded_key", "crowded_id"),
    [("7L", "id"), ("null", "id"), ("7L", "0L")],
    ids=["busy account", "no account", "copies of one posting"],
)
def test_salted_join_spreads_hot_key_across_partitions(spark, crowded_key, crowded_id):
    skewed_df = spark.range(ROWS, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {crowded_id}, id) AS id",
        f"if(id % 2 = 0, {crowded_key}, id % 3001) AS key",
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id")

    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select("id", "key", "found")
    )
    assert max_partition_size(joined_df) < ROWS / 4


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_membership_flag_broadcasts_only_up_to_limit(spark, limit, is_broadcast):
    df = create_df(spark, "id int, key bigint", (1, 5), (2, 5), (3, 6), (4, None))
    flagged_df = with_membership_flag(
        df, create_df(spark, "key bigint", (5,), (7,)), "listed", "id", limit
    )
    assert ("BroadcastHashJoin" in get_physical_plan(flagged_df)) == is_broadcast
    assert_same_rows(
        flagged_df, [(1, 5, True), (2, 5, True), (3, 6, False), (4, None, False)]
    )


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 200 = 0, -1, if(id % 3 = 0, -2, id)) AS key"
    )
    assert set(find_hot_keys(df, "key")) == {-2}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        salt_counts = find_hot_keys(df, "key")
    assert set(salt_counts) == {-1, -2} and 1 < salt_counts[-1] < 300 < salt_counts[-2]


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    counts_df = create_df(
        spark, "name string, times bigint", ("many", 400_001), ("one", 1), ("none", 0)
    )
    repeated_df = repeat_rows(counts_df, "times")
    assert_same_rows(
        repeated_df.groupBy("name").count(), [("many", 400_001), ("one", 1)]
    )
    assert max_partition_size(repeated_df) < 150_000


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Record the physical plan of every DataFrame counted, collected, checkpointed or written."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        return lambda df, *args: plans.append(get_physical_plan(df)) or action(
            df, *args
        )

    for name in ("count", "collect", "checkpoint"):
        monkeypatch.setattr(df_class, name, record_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(record_plan(df_class.write.fget)))
    return plans


def test_features_shuffle_transactions_once_with_column_pruning_and_salting(
    spark, sample, plans_run
):
    Warehouse(spark, sample).transaction_features.collect()
    totals_plan, trend_plan = [plan for plan in plans_run if "bank_trans" in plan]
    assert re.findall(r"bank_trans.*ReadSchema: (\S+)", totals_plan + trend_plan) == [
        "struct<account_id:bigint,date:bigint,type:string,amount:double,balance:double>",
        "struct<account_id:bigint,date:bigint,amount:double>",
    ]
    assert totals_plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*partial_count", totals_plan
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(account_id\S+ _salt", trend_plan))
        == 2
    )
    assert "element_at(map(" in trend_plan and "Window" not in trend_plan


def test_last_transaction_date_join_uses_shuffled_hash_join(spark, awkward):
    plan = get_physical_plan(Warehouse(spark, awkward).transaction_features)
    assert re.findall(r"(\w+Join) \[account_id\S+ _salt", plan) == ["ShuffledHashJoin"]


def test_build_warehouse_scans_transactions_twice(spark, awkward, plans_run):
    discover_jobs()["build_warehouse"](spark, awkward).collect()
    assert len(re.findall(r"FileScan.*bank_trans", "".join(plans_run))) == 2


def test_threshold_curve_shuffles_once_without_range_partitioning(
    spark, awkward, plans_run
):
    plan = get_physical_plan(discover_jobs()["threshold_curve"](spark, awkward))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "rangepartitioning" not in "".join([plan, *plans_run])


def test_large_file_is_split_across_partitions(spark):
    body = "\nid\n" + "\n".join(str(number) for number in range(3, ROWS))
    files_df = create_df(
        spark, "file_id bigint, file_name string, body string", (1, "ids.csv", body)
    )
    lines_df = file_lines(files_df, chunk_lines=100)
    assert_same_rows(
        lines_df.select("line_no", "line"), [(n, str(n)) for n in range(3, ROWS)]
    )
    assert max_partition_size(lines_df) < ROWS / 4


def test_parse_lines_splits_once_and_stays_under_jit_method_limit(
    spark, awkward, monkeypatch, capsys
):
    parsed_dfs = []
    monkeypatch.setattr(parsing, "checkpointed", lambda df: parsed_dfs.append(df) or df)
    parsing.parse_lines(
        file_lines(read_table(spark, awkward, "bank_file")), LEDGER_FEED.columns
    )

    assert (
        get_physical_plan(parsed_dfs[0]).count("regexp_extract_all(concat(line#") == 1
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_dfs[0].select("*").explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_top_targets_per_district_applies_limit_before_shuffle(spark, awkward):
    plan = get_physical_plan(
        discover_jobs()["top_targets_per_district"](spark, awkward)
    )
    assert re.search(
        r"Exchange hashpartitioning\(district_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "attributions" not in plan


def test_null_filters_are_pushed_down_to_scan(spark, awkward):
    assert "IsNull(amount)" in get_physical_plan(
        discover_jobs()["null_violations"](spark, awkward)
    )


def test_scoring_avoids_shuffle_and_computes_shap_once_only_when_needed(spark, awkward):
    model = ScoringModel({}, read_trees(spark, awkward), Calibration(6.0, -3.0))
    scored_df = model.score(discover_jobs()["feature_matrix"](spark, awkward))
    assert "tree_shap" not in get_physical_plan(scored_df.select("gbt_score"))

    plan = get_physical_plan(scored_accounts(scored_df, "gbt_score"))
    assert (
        plan.count("tree_log_odds") == plan.count("tree_shap") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "adoption_by_category",
        "audience_sizes",
        "funnel_by_cohort",
        "infer_file_schemas",
        "kpi_summary",
        "metrics_by_region",
        "model_gates",
        "threshold_curve",
        "top_drivers",
        "trend_windows",
    ],
)
def test_plan_has_no_python_udf_nested_loop_join_or_unpartitioned_window(
    spark, awkward, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, awkward))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
