"""Resumable end-to-end pipeline from the eight raw files to an exported targeting list."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.learners import BoostingSettings
from uptake.operators.targeting import targeting_list
from uptake.plans import training
from uptake.plans.funnel import export_stored_funnel
from uptake.plans.loading import load_raw_files
from uptake.plans.modelling import build_warehouse
from uptake.plans.quality import check_warehouse
from uptake.plans.targeting import export_published_targets
from uptake.sources import filesystem
from uptake.sources.tables import FEEDS, read_table, write_table
from uptake.training import TrainingRun
from uptake.workspace import output_folder

log = logging.getLogger(__name__)

STAGES = ("load", "build", "check", "funnel", "train", "targets")


def raw_files_to_targets(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    only: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on the files in `source` and return the ranked accounts.

    The stages are load, build, check, funnel, train and targets. A rerun with the same `dest`
    resumes after the last completed stage, unless the files or settings have changed. `only` runs
    a single stage, even if already completed, returns its result and invalidates all later stages.

    Failed data quality checks are reported and don't stop the run. A failed release gate blocks
    publishing and the export, and raises `ChecksFailed` if `strict` is set.
    """
    if only not in (None, *STAGES):
        raise ValueError(f"unknown stage {only!r}; choose from {STAGES}")
    stages = Stages(spark, source, output_folder(spark, dest), settings)
    for name in [only] if only else stages.unfinished():
        stages.run(name)
    last_stage = only or STAGES[-1]
    if strict and last_stage in ("train", "targets"):
        training.gates_passed(stages.result("gates"), strict)
    return stages.result(last_stage)


class Stages:
    """Pipeline stages, one method each. A stage reads only persisted data and returns its result."""

    def __init__(
        self, spark: SparkSession, source: str, dest: str, settings: BoostingSettings
    ):
        self._spark = spark
        self._source = source
        self._settings = settings
        self._raw = f"{dest}/raw"
        self._warehouse = f"{dest}/warehouse"
        self._published = f"{dest}/published"
        self._results = f"{dest}/results"
        self._progress = f"{dest}/progress.json"
        self._files = _fingerprint(spark, source)

    def load(self) -> DataFrame:
        return load_raw_files(self._spark, self._source, self._raw)

    def build(self) -> DataFrame:
        return build_warehouse(self._spark, self._raw, self._warehouse)

    def check(self) -> DataFrame:
        return check_warehouse(
            self._spark, self._raw, self._warehouse, built=self._warehouse
        )

    def funnel(self) -> DataFrame:
        return export_stored_funnel(self._spark, self._warehouse, self._published)

    def train(self) -> DataFrame:
        mart = read_table(self._spark, self._warehouse, "propensity_mart")
        run = TrainingRun(mart, self._settings)
        if training.gates_passed(
            write_table(run.gates, self._results, "gates"), strict=False
        ):
            training.publish(run, self._published)
        return run.scored_accounts

    def targets(self) -> DataFrame:
        if not training.gates_passed(self.result("gates"), strict=False):
            return targeting_list(self.result("train"))
        return export_published_targets(
            self._spark, self._published, self._published, min_score=0
        )

    def unfinished(self) -> tuple[str, ...]:
        """Return the first stage not completed for the current inputs, and all later stages."""
        completed = self._finished()
        pending = [
            i
            for i, name in enumerate(STAGES)
            if completed.get(name) != self._inputs(name)
        ]
        return STAGES[pending[0] :] if pending else ()

    def run(self, name: str) -> None:
        """Run a stage and write its result. Later stages are invalidated before it starts."""
        log.info("running stage %s", name)
        upstream = STAGES[: STAGES.index(name)]
        completed = {
            stage: inputs
            for stage, inputs in self._finished().items()
            if stage in upstream
        }
        self._record(completed)
        write_table(getattr(self, name)(), self._results, name)
        self._record(completed | {name: self._inputs(name)})

    def result(self, name: str) -> DataFrame:
        """Read the stored result of a stage."""
        return read_table(self._spark, self._results, name)

    def _inputs(self, name: str) -> str:
        return f"{self._files}, {self._settings}" if name == "train" else self._files

    def _finished(self) -> dict[str, str]:
        # An interrupted write leaves the progress file empty, which only causes a full rerun.
        return json.loads(filesystem.read_text(self._spark, self._progress) or "{}")

    def _record(self, completed: dict[str, str]) -> None:
        filesystem.write_text(
            self._spark, self._progress, json.dumps(completed, indent=2)
        )


def _fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    files = spark.read.format("binaryFile").load(
        [f"{source}/{feed.file_name}" for feed in FEEDS]
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return f"files {files.agg(digest).first()[0]}"
