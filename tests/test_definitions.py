"""Tests that every job with a SQL definition returns the same rows as its SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from uptake.cli import discover_jobs
from uptake.definitions import list_definitions, get_definition_sql

DEFINED_JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_definitions()
}

# These jobs return a fixed set of rows or fit parameters, so empty input needs its own test case.
AGGREGATION_JOBS = (
    "adoption_by_category",
    "audience_sizes",
    "backfill_feature_snapshots",
    "build_warehouse",
    "campaign_gains",
    "campaign_metrics",
    "class_weights",
    "feature_medians",
    "index_categories",
    "load_raw_tables",
    "model_gates",
    "refresh_dashboard",
    "refresh_transaction_features",
    "score_with_stored_trees",
    "stream_ledger_checks",
    "stream_stage_transactions",
)

CASES = [
    *[(name, data) for data in ("awkward", "sample") for name in DEFINED_JOBS],
    *[(name, "empty") for name in AGGREGATION_JOBS],
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def assert_job_matches_sql(name, data_dir):
        assert_matches_sql(
            DEFINED_JOBS[name](spark, data_dir), data_dir, get_definition_sql(name)
        )

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(
            assert_job_matches_sql, name, request.getfixturevalue(data)
        )
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
