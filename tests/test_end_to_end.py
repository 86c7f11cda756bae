"""End-to-end tests from raw files to the exported target list, including interrupted runs."""

import csv
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, read_file_contents, list_outputs, run_sql
from uptake.definitions import get_definition_sql
from uptake.errors import ChecksFailed
from uptake.operators.learners import BoostingSettings
from uptake.plans import end_to_end
from uptake.plans.end_to_end import STAGES, raw_files_to_targets
from uptake.plans.training import train_from_mart
from uptake.sources import exports
from uptake.sources.tables import FEEDS, read_table, table_path

FAST_SETTINGS = BoostingSettings(trees=8, learning_rate=0.3, min_leaf_rows=10)


def write_csv_files(tables_dir, output_dir):
    """Write the raw tables as eight semicolon-delimited CSV files."""
    output_dir.mkdir()
    for feed in FEEDS:
        with open(
            output_dir / feed.file_name, "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, list(feed.columns), delimiter=";")
            writer.writeheader()
            writer.writerows(
                pq.read_table(table_path(tables_dir, feed.table)).to_pylist()
            )
    return str(output_dir)


def read_completed_stages(dest):
    return tuple(json.loads((dest / "progress.json").read_text()))


def test_resumed_run_matches_uninterrupted_run(spark, sample, tmp_path, monkeypatch):
    source = write_csv_files(sample, tmp_path / "files")
    dest = tmp_path / "run"

    def simulate_failure(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(end_to_end, "TrainingRun", simulate_failure)
        raw_files_to_targets(spark, source, str(dest), settings=FAST_SETTINGS)
    assert read_completed_stages(dest) == STAGES[:4]
    snapshot = read_file_contents(dest / "raw") | read_file_contents(dest / "warehouse")

    targets = sorted(
        raw_files_to_targets(
            spark, source, str(dest), None, FAST_SETTINGS, True
        ).collect()
    )
    assert (
        read_file_contents(dest / "raw") | read_file_contents(dest / "warehouse")
        == snapshot
    )
    for feed in FEEDS:
        raw_df = read_table(spark, str(dest / "raw"), feed.table)
        assert raw_df.count() == read_table(spark, sample, feed.table).count()

    num_accounts = run_sql(sample, get_definition_sql("propensity_mart")).num_rows
    assert [row.target_rank for row in targets] == list(range(1, num_accounts + 1))
    assert targets == sorted(targets, key=lambda row: (-row.score, row.account_id))
    expected = [row[1:] for row in targets]
    assert_same_rows(exports.TARGETS.read(spark, str(dest / "published")), expected)
    assert_same_rows(
        train_from_mart(spark, str(dest / "warehouse"), settings=FAST_SETTINGS),
        expected,
    )
    assert all(
        output.count()
        for output in exports.read_outputs(spark, str(dest / "published"))
    )
    assert (
        read_table(spark, str(dest / "results"), "check").filter("not passed").count()
    )
    assert read_table(spark, str(dest / "warehouse"), "quality_report").count() == 42
    assert read_table(spark, str(dest / "warehouse"), "reference_report").count() == 8


def test_handles_failed_quality_gates_single_stage_runs_and_changed_inputs(
    spark, awkward, tmp_path
):
    source = write_csv_files(awkward, tmp_path / "files")
    dest = tmp_path / "run"
    settings = replace(FAST_SETTINGS, trees=1)

    assert (
        raw_files_to_targets(spark, source, str(dest), settings=settings).count() == 7
    )
    assert list_outputs(dest / "published") == ["funnel.csv"]
    snapshot = read_file_contents(dest)
    with pytest.raises(ChecksFailed):
        raw_files_to_targets(spark, source, str(dest), settings=settings, strict=True)
    assert read_file_contents(dest) == snapshot

    def get_pending_stages(settings):
        return end_to_end.Stages(spark, source, str(dest), settings).unfinished()

    assert get_pending_stages(settings) == () and get_pending_stages(FAST_SETTINGS) == (
        "train",
        "targets",
    )
    assert_same_rows(
        raw_files_to_targets(spark, source, str(dest), "funnel"), [(8, 3, 2, 3)]
    )
    assert read_completed_stages(dest) == STAGES[:4]
    (tmp_path / "files" / "card.csv").write_text("card_id\n")
    assert get_pending_stages(settings) == STAGES
