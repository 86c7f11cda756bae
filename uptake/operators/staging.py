"""Staging layer: rename raw columns and parse encoded values.

No rows are dropped or repaired here, so the data quality checks can still detect bad records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.birth_numbers import AGE_YEAR, birth_age, birth_gender
from uptake.functions.dates import parse_issued, parse_yymmdd
from uptake.functions.numbers import lenient_number


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Stage accounts, parsing the opening date."""
    return raw.select(
        "account_id",
        "district_id",
        F.col("frequency").alias("statement_frequency"),
        parse_yymmdd(F.col("date")).alias("opened_date"),
    )


def stage_clients(raw: DataFrame, age_year: int = AGE_YEAR) -> DataFrame:
    """Stage clients, replacing the birth number with the gender and age derived from it."""
    return raw.select(
        "client_id",
        "district_id",
        birth_gender(F.col("birth_number")).alias("gender"),
        birth_age(F.col("birth_number"), age_year).alias("client_age"),
    )


def stage_dispositions(raw: DataFrame) -> DataFrame:
    """Stage dispositions, which link clients to accounts and record the client's role."""
    return raw.select(
        "disp_id", "client_id", "account_id", F.col("type").alias("disp_type")
    )


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Stage ledger transactions, parsing the value date."""
    return raw.select(
        "trans_id",
        "account_id",
        parse_yymmdd(F.col("date")).alias("trans_date"),
        F.col("type").alias("trans_type"),
        "operation",
        "amount",
        "balance",
        "k_symbol",
        F.col("bank").alias("counterpart_bank"),
        F.col("account").alias("counterpart_account"),
    )


def stage_loans(raw: DataFrame) -> DataFrame:
    """Stage loans, parsing the origination date."""
    return raw.select(
        "loan_id",
        "account_id",
        parse_yymmdd(F.col("date")).alias("loan_date"),
        F.col("amount").alias("loan_amount"),
        F.col("duration").alias("loan_duration_months"),
        F.col("payments").alias("monthly_payment"),
        F.col("status").alias("loan_status"),
    )


def stage_cards(raw: DataFrame) -> DataFrame:
    """Stage cards, parsing the issue date and dropping its time component."""
    return raw.select(
        "card_id",
        "disp_id",
        F.col("type").alias("card_type"),
        parse_issued(F.col("issued")).alias("issued_date"),
    )


def stage_districts(raw: DataFrame) -> DataFrame:
    """Stage districts, renaming the coded columns and casting the numeric ones."""
    return raw.select(
        F.col("a1").alias("district_id"),
        F.col("a2").alias("district_name"),
        F.col("a3").alias("region"),
        lenient_number(F.col("a4"), "int").alias("population"),
        lenient_number(F.col("a10")).alias("urban_ratio"),
        lenient_number(F.col("a11")).alias("avg_salary"),
        lenient_number(F.col("a13")).alias("unemployment_rate"),
        lenient_number(F.col("a14"), "int").alias("entrepreneurs_per_1000"),
        lenient_number(F.col("a16"), "int").alias("crimes_count"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage standing orders, renaming the amount and purpose columns."""
    return raw.select(
        "order_id",
        "account_id",
        "bank_to",
        "account_to",
        F.col("amount").alias("order_amount"),
        F.col("k_symbol").alias("order_type"),
    )
