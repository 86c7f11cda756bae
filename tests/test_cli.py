"""Tests for the CLI and intermediate output locations."""

from types import SimpleNamespace

import pytest

from uptake import workspace
from uptake.cli import EXIT_CHECKS_FAILED, discover_jobs, main


@pytest.mark.parametrize(
    "command", [[], *[[name] for name in discover_jobs()]], ids=" ".join
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: uptake" in capsys.readouterr().out


def test_passes_options_to_job(spark, awkward, tmp_path):
    options = [
        "--dest",
        str(tmp_path),
        "--segments",
        "Low",
        "High",
        "--min-score",
        "0.3",
    ]
    assert (
        main(
            ["export_targeting_list", awkward, *options, "--save", f"{tmp_path}/result"]
        )
        == 0
    )
    saved_rows = sorted(spark.read.parquet(f"{tmp_path}/result").collect())
    assert [row.account_id for row in saved_rows] == [4, 3, 1]
    assert (tmp_path / "targeting_list.csv").exists()


def test_passes_grouped_options_to_job(spark, awkward, capsys):
    assert (
        main(
            [
                "compare_trained_models",
                awkward,
                "--trees",
                "1",
                "--learning-rate",
                "0.5",
            ]
        )
        == 0
    )
    assert "test_positives" in capsys.readouterr().out


def test_failed_checks_set_exit_code(spark, awkward, capsys):
    assert main(["quality_report", awkward]) == EXIT_CHECKS_FAILED
    assert "stg_transactions.trans_id.unique" in capsys.readouterr().err


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path, second_path = (workspace.output_folder(spark, None) for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
