"""Staged output commits, so failures lose no data and readers never see a mix of two runs.

New outputs are written under `_staging`, committed together by a single marker file, and then moved
into place. The previous outputs are retained under `_replaced` for rollback or later cleanup.
"""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from uptake.sources import filesystem

_STAGING = "_staging"
_REPLACED = "_replaced"
_READY = "_READY"
_SWAP_LOCK = threading.Lock()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path. On success, its entries replace the matching entries in `folder`."""
    run_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    staging = filesystem.OwnedFolder(spark, f"{folder}/{_STAGING}/{run_id}")
    try:
        yield staging.path
    except Exception:
        staging.remove()
        raise
    with _SWAP_LOCK:
        filesystem.write_text(spark, f"{staging.path}/{_READY}")
        # First recover any committed run that was interrupted mid-swap.
        for pending_run_id in _ready_runs(spark, folder):
            if pending_run_id != run_id:
                _swap_in_staged_run(spark, folder, pending_run_id)
        _swap_in_staged_run(spark, folder, run_id)
        staging.remove()


def current_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or its latest committed staging path if the writer stopped before the move."""
    folder, _, name = path.rstrip("/").rpartition("/")
    with _SWAP_LOCK:
        staged = [
            f"{folder}/{_STAGING}/{run_id}/{name}"
            for run_id in _ready_runs(spark, folder)
        ]
        pending = [
            candidate for candidate in staged if filesystem.exists(spark, candidate)
        ]
    return pending[-1] if pending else path


def _ready_runs(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        filesystem.list_folders_with_marker(spark, f"{folder}/{_STAGING}", _READY)
    )


def _swap_in_staged_run(spark: SparkSession, folder: str, run_id: str) -> None:
    """Move a run's staged entries into place.

    All replaced entries are archived first, so readers unaware of staging never see mixed runs.
    """
    names = filesystem.visible_names(spark, f"{folder}/{_STAGING}/{run_id}")
    for name in names:
        if filesystem.exists(spark, f"{folder}/{name}"):
            filesystem.move(
                spark, f"{folder}/{name}", f"{folder}/{_REPLACED}/{run_id}/{name}"
            )
    for name in names:
        filesystem.move(
            spark, f"{folder}/{_STAGING}/{run_id}/{name}", f"{folder}/{name}"
        )
