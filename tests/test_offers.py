"""Tests for scoring with a published model and the weekly offer cycle. All data is synthetic."""

import json

import pytest

from tests.helpers import (
    assert_same_rows,
    read_file_contents,
    stopped_before,
    write_bank_tables,
    write_part,
)
from uptake.features import LABEL
from uptake.operators import activity
from uptake.plans import modelling, offers, rescoring
from uptake.sources import exports
from uptake.sources.tables import FEEDS, write_table
from uptake.stored_feed import StoredFeed

# The single-tree model scores HIGH when the average balance exceeds 500, and LOW otherwise.
HIGH, LOW = 0.9076, 0.0924
BALANCES = {1: 900.0, 2: 900.0, 3: 100.0, 4: 900.0, 5: None}
_LEDGER_HEADER = "trans_id;account_id;date;balance\n"
BANK_TABLES = {
    "bank_account": [
        (account_id, 1, "monthly", 930101) for account_id in [*BALANCES, 11]
    ],
    "bank_trans": [
        (10 * account_id + n, account_id, 930102, "PRIJEM", None, 1.0, balance)
        for account_id, balance in BALANCES.items()
        for n in range(3)
    ]
    # Account 11 only counts as active until these three identical transactions are deduplicated.
    + [(110, 11, 930102, "PRIJEM", None, 1.0, 900.0)] * 3,
    "bank_loan": [(1, 4, 930601, 1.0, 1, 1.0, "B")] * 2
    + [(2, 99, 930601, 1.0, 1, 1.0, "A")] * 2,
    "tree_node": [
        (1, 0, 1, "numeric", "avg_balance", 500.0, [], 2, 0.0),
        (2, 0, 2, "leaf", "", 0.0, [], 1, -2.0),
        (3, 0, 3, "leaf", "", 0.0, [], 1, 2.0),
    ],
    # Incremental updates: account 3's balance rises, account 2 takes a loan, account 4's bad loan
    # status is corrected, and five low-balance accounts are added.
    "bank_file": [
        (2, "trans.csv", _LEDGER_HEADER + "30;3;930102;9000"),
        (
            3,
            "trans.csv",
            _LEDGER_HEADER + "".join(f"{n}0;{n};930102;1\n" for n in range(6, 11)),
        ),
        (5, "loan.csv", "loan_id;account_id;status\n1;4;B\n1;4;X\n3;2;C\n;1;D\nbroken"),
        (4, "loan.csv", "loan_id;account_id;status\n3;2;X"),
    ],
}
FIRST_CHANGES = [
    (1, "kept", HIGH, HIGH, 1, "avg_balance"),
    (2, "withdrawn", HIGH, HIGH, None, None),
    (3, "added", LOW, HIGH, 2, "avg_balance"),
    (4, "added", None, HIGH, 3, "avg_balance"),
    (5, "kept", HIGH, HIGH, 4, "avg_balance"),
    (11, "withdrawn", HIGH, HIGH, None, None),
]


def test_rescoring_imputes_with_stored_medians(spark, tmp_path):
    source = write_bank_tables(tmp_path / "raw", BANK_TABLES)
    dest = tmp_path / "out"
    scores_df = rescoring.rescore_with_published_model(spark, source, str(dest))
    # Imputing with the updated mart's median balance (1) would give account 5 the low score.
    expected = dict.fromkeys([1, 2, 3, 5, 11], HIGH) | dict.fromkeys(range(6, 11), LOW)
    assert_same_rows(scores_df.select("account_id", "score"), expected.items())

    model_snapshot = read_file_contents(dest / "model")
    unlabelled_df = modelling.propensity_mart(spark, source).drop(LABEL)
    write_table(unlabelled_df, str(tmp_path), "propensity_mart")
    original_scores_df = rescoring.score_stored_mart(spark, str(tmp_path), str(dest))
    assert_same_rows(original_scores_df, rescoring.rescore_accounts(spark, source))
    candidates_df = rescoring.offer_candidates(spark, source, model=str(dest / "model"))
    assert_same_rows(
        candidates_df.select("target_rank", "account_id"), enumerate([1, 2, 5, 11], 1)
    )
    assert read_file_contents(dest / "model") == model_snapshot

    params_path = dest / "model" / "parameters.json"
    (dest / "model" / ".parameters.json.crc").unlink(missing_ok=True)
    params_path.write_text(
        json.dumps(json.loads(params_path.read_text()) | {"calibration": {}})
    )
    with pytest.raises(ValueError, match="lacks slope, intercept"):
        rescoring.score_stored_mart(spark, str(tmp_path), str(dest))
    with pytest.raises(FileNotFoundError):
        rescoring.score_stored_mart(spark, str(tmp_path), model=source)


def test_cycle_recovers_from_interruption_and_diffs_against_previous_cycle(
    spark, tmp_path
):
    source = write_bank_tables(tmp_path / "raw", BANK_TABLES)
    dest = str(tmp_path / "out")
    with stopped_before("cycles/1/_INPUTS"):
        offers.update_offer_list(spark, source, dest)
    for _ in range(2):
        assert_same_rows(offers.update_offer_list(spark, source, dest), FIRST_CHANGES)
    assert_same_rows(exports.OFFER_CHANGES.read(spark, dest), FIRST_CHANGES)
    assert [row.account_id for row in exports.OFFERS.read(spark, dest).collect()] == [
        1,
        3,
        4,
        5,
    ]

    [loan_feed] = [feed for feed in FEEDS if feed.table == "bank_loan"]
    stored_loans = StoredFeed(spark, f"{dest}/tables/bank_loan", loan_feed)
    assert_same_rows(
        stored_loans.read().select("loan_id", "status"), zip([1, 2, 2, 3], "XAAC")
    )
    rejection_reasons = {row.reason for row in stored_loans.set_aside.read().collect()}
    assert rejection_reasons == {"missing_loan_id", "field_count"}

    write_part(
        source,
        "bank_file",
        [(1, "loan.csv", "loan_id;account_id;status\n1;4;D\n4;1;D")],
        1,
    )
    changes_df = offers.update_offer_list(spark, source, dest).filter(
        "list_change != 'kept'"
    )
    assert_same_rows(changes_df, [(1, "withdrawn", HIGH, None, None, None)])


def test_first_cycle_reuses_mart_for_medians_and_offer_list(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_lifetime_totals = activity.lifetime_totals
    monkeypatch.setattr(
        activity,
        "lifetime_totals",
        lambda df: captured_dfs.append(df) or original_lifetime_totals(df),
    )
    source = write_bank_tables(tmp_path / "raw", BANK_TABLES)
    assert_same_rows(
        offers.update_offer_list(spark, source, str(tmp_path / "out")), FIRST_CHANGES
    )
    assert len(captured_dfs) == 2
