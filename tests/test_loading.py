"""Tests for ingesting source files into raw tables. All data, valid or malformed, is synthetic."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.awkward_bank import FILE_ROWS
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    write_bank_tables,
)
from uptake.operators import parsing
from uptake.operators.parsing import parse_lines
from uptake.plans import loading
from uptake.session import session_settings
from uptake.sources import deliveries
from uptake.sources.deliveries import read_text_files
from uptake.sources.tables import FEEDS, SCHEMAS, read_table, table_path


def test_columns_are_mapped_by_per_file_header(spark, awkward):
    df = loading.read_ledger_files(spark, awkward).filter("file_id = 5")
    assert_same_rows(
        df.select("trans_id", "account_id", "amount", "k_symbol", "bank"),
        [
            (14, 2, 7.25, 'say "hi"; bye\\', None),
            (14, 2, 8.0, " padded ", None),
            (31, None, None, None, None),
        ],
    )


def test_rejected_lines_are_stored_with_location_and_reason(spark, awkward, tmp_path):
    loading.read_ledger_files(spark, awkward, str(tmp_path))
    rejected_rows = read_table(spark, str(tmp_path), loading.REJECTED_LINES).collect()
    assert Counter(row.reason for row in rejected_rows) == {
        "bad_amount": 6,
        "bad_trans_id": 3,
        "field_count": 3,
        "broken_quoting": 3,
    }
    file_contents = {file_id: content for file_id, _, content in FILE_ROWS}
    assert all(
        file_contents[row.file_id].split("\n")[row.line_no - 1] == row.line
        for row in rejected_rows
    )


def test_reload_overwrites_tables(spark, awkward, tmp_path):
    first_report = loading.load_raw_tables(spark, awkward, str(tmp_path)).collect()
    assert_same_rows(
        loading.load_raw_tables(spark, awkward, str(tmp_path)), first_report
    )
    for feed in FEEDS:
        stored_df = spark.read.parquet(table_path(str(tmp_path), feed.table))
        assert ", ".join(map(" ".join, stored_df.dtypes)) == SCHEMAS[feed.table]
    districts_df = read_table(spark, str(tmp_path), "bank_district")
    assert_same_rows(
        districts_df.select("a1", "a2", "a3", "a13"), [(4, "Moor", None, "?")]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1024])
def test_input_splits_are_parsed_with_their_file_header(
    spark, tmp_path, broadcast_bytes
):
    long_csv = "\ufeff\r\nID;name\r\n" + "".join(
        f'{n};"n;{n}"\r\n' for n in range(3000)
    )
    (tmp_path / "long.csv").write_bytes(long_csv.encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"name;id\nx;-1\nname;id\ny;?")
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "late.csv").write_text("\n" * 10_000 + "id\n-2")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        lines_df = deliveries.read_lines(
            read_text_files(spark, str(tmp_path)), broadcast_bytes
        )
        accepted_df, rejected_df = parse_lines(
            lines_df, {"id": "bigint", "name": "string"}
        )
        expected_accepted = [
            (-2, None),
            (-1, "x"),
            *[(n, f"n;{n}") for n in range(3000)],
        ]
        assert_same_rows(accepted_df.select("id", "name"), expected_accepted)
        expected_rejected = [("name;id", "bad_id"), ("y;?", "bad_id")]
        assert_same_rows(rejected_df.select("line", "reason"), expected_rejected)


def test_loading_from_disk_matches_loading_from_table(spark, tmp_path):
    files = FILE_ROWS + [
        (12, "card.csv", "type;type\ntype;type\ngo\rld;x\ntype;type"),
        (13, "client.csv", 'client_id;"open\n1;2\n'),
    ]
    for file_id, name, content in files:
        (tmp_path / "disk" / str(file_id)).mkdir(parents=True)
        (tmp_path / "disk" / str(file_id) / name).write_bytes((content or "").encode())
    source = write_bank_tables(tmp_path / "table", {"bank_file": files})
    expected_df = loading.load_raw_tables(spark, source, f"{tmp_path}/a")
    report_df = loading.load_raw_files(
        spark, f"{tmp_path}/disk", f"{tmp_path}/b", subfolders=True
    )

    table_stats = {row.table_name: row for row in report_df.collect()}
    assert_same_rows([row[:4] for row in table_stats.values()], expected_df)
    assert table_stats["card"][1:] == (1, 3, 0, 0, 9, 13) and table_stats["client"][
        1:
    ] == (1, 0, 1, 0, 0, 0)
    assert (
        table_stats["order_"][1:] == (1, 2, 0, 1, 8, 0)
        and table_stats["disp"][1:] == (0,) * 6
    )
    assert_same_rows(
        *[read_table(spark, f"{tmp_path}/{run}", "bank_trans") for run in "ab"]
    )


def test_missing_file_fails_load_before_any_write(spark, tmp_path):
    (tmp_path / "account.csv").write_text("account_id\n1\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.load_raw_files(spark, str(tmp_path), str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_reading_partially_written_table_raises(spark, tmp_path):
    (tmp_path / "bank_trans.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(OSError, match="partly written"):
        read_table(spark, str(tmp_path), "bank_trans")


def test_read_delimited_infers_or_casts_types(spark, tmp_path):
    path = tmp_path / "loan.csv"
    path.write_text('status;amount;loan_id\n"A;""x""";1.5;5000000000\n')
    inferred_df = deliveries.read_delimited(spark, str(path))
    assert inferred_df.dtypes == [
        ("status", "string"),
        ("amount", "double"),
        ("loan_id", "bigint"),
    ]
    column_types = {"loan_id": "bigint", "status": "string"}
    cast_df = deliveries.read_delimited(spark, str(path), columns=column_types)
    assert_same_rows(cast_df, [(5000000000, 'A;"x"')])


def test_header_lookup_supports_codegen_and_only_rejected_rows_keep_file_name(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        parsing, "checkpointed", lambda df: captured_dfs.append(df) or df
    )
    content = 'name;id\nplain;1\n"a;""b""";"2"\n"";\n;""\nbad;+3'
    files_df = create_df(
        spark, SCHEMAS["bank_file"], (1, "ids.csv", content)
    ).repartition(1)
    result = parse_lines(
        deliveries.file_lines(files_df), {"id": "bigint", "name": "string"}
    )

    expected_accepted = [(1, "plain"), (2, 'a;"b"'), (None, None), (None, None)]
    assert_same_rows(result.accepted.select("id", "name"), expected_accepted)
    assert_same_rows(result.rejected, [(1, "ids.csv", 6, "bad;+3", "bad_id")])
    assert captured_dfs[0].dropna(subset="file_name").count() == 1
    lookups = [
        node
        for node in get_physical_plan(captured_dfs[0]).splitlines()
        if "array_position(header" in node
    ]
    assert lookups and not any("lambdafunction" in node for node in lookups)
