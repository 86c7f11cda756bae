"""Tests that data quality checks pass on valid rows and report violations on invalid rows."""

import pytest

from tests.awkward_bank import TRANSACTION_ROWS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    write_bank_tables,
)
from uptake.definitions import get_definition_sql
from uptake.errors import ChecksFailed
from uptake.expectations import FOREIGN_KEYS, reference_report
from uptake.operators import quality as checks
from uptake.operators.ledger import deduplicate_postings
from uptake.plans import quality
from uptake.sources.tables import read_table, write_table
from uptake.warehouse import Warehouse

VALID_BANK_TABLES = {
    "bank_account": [(1, 1, "monthly", 930101), (2, 1, "monthly", 930101)],
    "bank_client": [(1, 755301, 1)],
    "bank_disp": [(1, 1, 1, "OWNER")],
    "bank_trans": [(n, n, 930102, "PRIJEM", None, 5.0, 5.0) for n in (1, 2)],
    "bank_loan": [(1, 2, 930601, 100.0, 10, 10.0, "B")],
    "bank_district": [(1, "Hill", "north")],
}


def test_valid_data_passes_and_invalid_stored_mart_fails(spark, tmp_path):
    source = write_bank_tables(tmp_path / "raw", VALID_BANK_TABLES)
    warehouse_dir = str(tmp_path / "built")
    Warehouse(spark, source).build(warehouse_dir)
    report = quality.quality_report(
        spark, source, built=warehouse_dir, strict=True
    ).collect()
    assert len(report) == 42 and all(check.passed for check in report)

    invalid_mart_df = create_df(
        spark, "account_id bigint, adopted_credit_product int", (2, 7), (2, None)
    )
    write_table(invalid_mart_df, warehouse_dir, "propensity_mart")
    with pytest.raises(ChecksFailed) as exc_info:
        quality.quality_report(
            spark, source, dest=warehouse_dir, built=warehouse_dir, strict=True
        )
    assert "propensity_mart.account_id.no_bad_loans" in exc_info.value.names
    stored_report_df = read_table(spark, warehouse_dir, "quality_report")
    assert_same_rows(
        stored_report_df.filter("not passed").select("check_name", "failures"),
        [("unique", 1), ("not_null", 1), ("label_is_binary", 2), ("no_bad_loans", 2)],
    )


def test_nulls_fail_only_the_not_null_check(spark):
    df = create_df(
        spark,
        "id int, code string",
        (1, "A"),
        (1, "X"),
        (1, "X"),
        (None, None),
        (None, "a"),
    )
    null_violations_df = checks.not_null(df, ["id", "code"]).select("column_name")
    assert_same_rows(null_violations_df, [("id",), ("id",), ("code",)])
    assert_same_rows(checks.unique(df, "id"), [(1, 3)])
    assert_same_rows(checks.accepted_values(df, "code", ["A"]), [("X", 2), ("a", 1)])
    assert_same_rows(checks.relationships(df, "id", spark.range(1), "id"), [(1, 3)])


def test_label_audit_counts_every_mart_row_and_bad_loan_pair(spark):
    mart_df = create_df(
        spark,
        "account_id bigint, adopted_credit_product int",
        (1, 1),
        (1, None),
        (2, 2),
        (3, 0),
    )
    loan_rows = [(1, "B"), (1, "B"), (1, "D"), (3, "b"), (4, "B")]
    loans_df = create_df(spark, "account_id bigint, loan_status string", *loan_rows)
    assert_same_rows(
        checks.label_audit(mart_df, loans_df),
        [("label_is_binary", 1, 1), ("label_is_binary", 2, 1), ("no_bad_loans", 1, 6)],
    )


def test_every_ledger_row_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    dest = str(tmp_path)
    for _ in range(2):
        quality.quarantine_ledger(spark, awkward, dest)
    clean_df = read_table(spark, dest, "clean_transactions")
    quarantined_df = read_table(spark, dest, "quarantined_transactions")

    assert clean_df.columns == Warehouse(spark, awkward).stg_transactions.columns
    assert quarantined_df.columns == [
        *read_table(spark, awkward, "bank_trans").columns,
        "reason",
    ]
    assert checks.unique(clean_df, "trans_id").isEmpty()
    ids_df = clean_df.select("trans_id").union(quarantined_df.select("trans_id"))
    assert_same_rows(ids_df, [row[:1] for row in TRANSACTION_ROWS])


def test_duplicate_id_is_quarantined_even_if_rows_differ(spark, tmp_path):
    conflicting_rows = [(1, 1, 930102, "PRIJEM", None, amount) for amount in (5.0, 6.0)]
    source = write_bank_tables(
        tmp_path, VALID_BANK_TABLES | {"bank_trans": conflicting_rows}
    )
    assert_same_rows(quality.quarantine_ledger(spark, source), [(1, "repeat", 1)])


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_distinct_estimates_are_within_tolerance_and_row_counts_are_exact(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    key_counts = quality.key_counts_approx(spark, data_dir).collect()
    assert len(key_counts) == 12
    for table, column, row_count, null_count, estimate in key_counts:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        total_count, non_null_count, distinct_count = (
            run_sql(data_dir, sql).to_pylist()[0].values()
        )
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert (
            abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
            and estimate <= non_null_count
        )


def test_check_warehouse_writes_both_reports_even_on_failure(spark, awkward, tmp_path):
    with pytest.raises(ChecksFailed, match="bank_card.disp_id.relationships"):
        quality.check_warehouse(spark, awkward, str(tmp_path), strict=True)
    for name in ("quality_report", "orphan_keys"):
        assert_matches_sql(
            read_table(spark, str(tmp_path), name), awkward, get_definition_sql(name)
        )

    report_df = quality.check_warehouse(spark, awkward, str(tmp_path))
    assert_same_rows(
        report_df.groupBy("report_name").count(), [("quality", 42), ("references", 8)]
    )
    foreign_key_checks_df = report_df.filter("check_name = 'relationships'")
    assert_same_rows(
        foreign_key_checks_df.select("table_name", "column_name", "failures"),
        [(child_table, column, 1) for child_table, column, *_ in FOREIGN_KEYS],
    )


def test_referential_integrity_passes_without_orphan_keys(spark, tmp_path):
    orphans_df = quality.orphan_keys(
        spark, write_bank_tables(tmp_path, VALID_BANK_TABLES)
    )
    assert_same_rows(
        reference_report(orphans_df).select("failures", "passed"), [(0, True)] * 8
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_deduplication_counts_match_with_and_without_broadcast(spark, broadcast_limit):
    df = create_df(
        spark, "trans_id bigint, n int", (1, 5), (2, 7), (2, 6), (None, 1), (None, 1)
    )
    assert_same_rows(
        deduplicate_postings(df, broadcast_limit), [(1, 5, 1), (2, 6, 2), (None, 1, 2)]
    )
