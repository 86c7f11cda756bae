"""Tests for published files, the targeting list and dashboard panels."""

import csv
import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.helpers import assert_same_rows
from uptake.plans import dashboard, publishing, targeting
from uptake.session import session_settings
from uptake.sources import exports
from uptake.sources.tables import read_table

# Synthetic results in a format an external tool might write: single files and indented JSON.
EXPECTED_FILES = {
    "scored_accounts.csv": (
        "account_id,score,segment,shap_1_name,shap_1_value,shap_2_name,shap_2_value,"
        "shap_3_name,shap_3_value\n"
        "1,0.2,Low,gender,-0.5,has_card,0.25,card_type,0.0\n2,0.7,Medium,,,,,,\n3,0.9,High,,,,,,\n"
    ),
    "funnel.csv": "accounts_opened,active_accounts,eligible_accounts,adopted_accounts\n8,7,0,2\n",
    "global_importance.csv": "feature,mean_abs_shap\nhas_card,0.25\ngender,0.5\ncard_type,0.25\n",
    "metrics.json": json.dumps(
        {"lr_auc_roc": 0.6, "lr_pr_auc": 0.2, "gbt_auc_roc": 0.87, "gbt_pr_auc": None},
        indent=2,
    ),
}


@pytest.fixture
def plain_files(tmp_path):
    for name, content in EXPECTED_FILES.items():
        (tmp_path / name).write_text(content)
    return str(tmp_path)


def test_exported_part_files_are_in_rank_order(spark, sample, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        targeting.export_targeting_list(spark, sample, str(tmp_path), min_score=0.0)
        ranked_df = targeting.export_targeting_list(
            spark, sample, str(tmp_path), min_score=0.1
        )

    part_files = sorted((tmp_path / "targeting_list.csv").glob("part-*"))
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1 and list(csv_rows[0]) == ranked_df.columns[1:]
    expected_ids = [row.account_id for row in sorted(ranked_df.collect())]
    assert [int(row["account_id"]) for row in csv_rows] == expected_ids


@pytest.mark.parametrize(
    ("segments", "min_score", "expected"),
    [
        (["High", "Medium", "Low"], 0.7, [3, 2]),
        (["Low", "High"], 0.0, [3, 1]),
        ([], 0.0, []),
    ],
)
def test_targeting_list_filters_by_segment_and_min_score(
    spark, plain_files, segments, min_score, expected
):
    targets_df = targeting.export_published_targets(
        spark, plain_files, None, segments, min_score
    )
    assert_same_rows(
        targets_df.select("target_rank", "account_id"), enumerate(expected, start=1)
    )


def test_unknown_segment_raises(spark, plain_files):
    with pytest.raises(ValueError, match="high"):
        targeting.export_published_targets(spark, plain_files, segments=["high"])


def test_targeting_list_uses_display_headers(spark, awkward):
    assert targeting.targeting_display(spark, awkward, headings=True).columns[1:] == [
        *["Account ID", "Propensity Score", "Segment"],
        *["Driver 1", "Impact 1", "Driver 2", "Impact 2", "Driver 3", "Impact 3"],
    ]


def test_metrics_export_preserves_null_fields(spark, empty, tmp_path):
    publishing.export_metrics(spark, empty, str(tmp_path))
    [part_file] = (tmp_path / "metrics.json").glob("part-*")
    assert json.loads(part_file.read_text()) == dict.fromkeys(
        json.loads(EXPECTED_FILES["metrics.json"])
    )


def test_panels_use_published_files_and_filter_only_targeting_list(spark, plain_files):
    dest = f"{plain_files}/panels"
    assert_same_rows(
        dashboard.build_panels(
            spark, plain_files, dest, segments=["High"], min_score=0.5
        ),
        [
            ("kpi_summary", 1, 3.0),
            ("score_histogram", 3, 3.0),
            ("targeting_display", 1, 0.9),
            ("funnel_conversion", 4, 17.0),
            ("top_features", 3, 1.0),
            ("model_comparison", 4, 1.67),
        ],
    )
    kpis_df = read_table(spark, dest, "kpi_summary")
    assert_same_rows(kpis_df, [(3, 2, 0.87, None, "3", "2", "0.870", None)])
    top_features_df = read_table(spark, dest, "top_features").select(
        "importance_rank", "feature"
    )
    assert_same_rows(
        top_features_df, enumerate(["gender", "card_type", "has_card"], start=1)
    )
    funnel_df = read_table(spark, dest, "funnel_conversion").select(
        "stage_no", "conversion_text"
    )
    assert_same_rows(
        funnel_df, enumerate(["—", "87.5% of opened", "0.0% of active", None], start=1)
    )


def test_header_schema_mismatch_raises(spark, tmp_path):
    swapped_header_csv = (
        "active_accounts,accounts_opened,eligible_accounts,adopted_accounts\n1,2,1,1\n"
    )
    (tmp_path / "funnel.csv").write_text(swapped_header_csv)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        exports.FUNNEL.read(spark, str(tmp_path)).collect()


def test_reading_partially_written_scores_raises(spark, tmp_path):
    (tmp_path / "scored_accounts.csv" / "_temporary").mkdir(parents=True)
    with pytest.raises(OSError, match="partly written"):
        targeting.export_published_targets(spark, str(tmp_path))
