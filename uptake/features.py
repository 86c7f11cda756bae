"""Column names of the model's key, label and features."""

KEY = "account_id"
LABEL = "adopted_credit_product"

# Model inputs and attribution arrays follow this feature order.
TRANSACTION_FEATURES = (
    "total_transaction_count",
    "account_age_days",
    "avg_monthly_transaction_count",
    "avg_transaction_amount",
    "total_credit_amount",
    "total_debit_amount",
    "credit_debit_ratio",
    "avg_balance",
    "balance_volatility",
    "min_balance_ever",
    "days_since_last_transaction",
    "transaction_trend",
)
DISTRICT_FEATURES = (
    "district_avg_salary",
    "district_unemployment_rate",
    "district_crimes_count",
    "district_urban_ratio",
)
NUMERIC_FEATURES = (
    *TRANSACTION_FEATURES,
    "client_age",
    *DISTRICT_FEATURES,
    "standing_order_count",
    "avg_standing_order_amount",
)
CATEGORY_FEATURES = ("gender", "statement_frequency", "card_type")
FLAG_FEATURES = ("has_card", "has_standing_order")
FEATURES = (*NUMERIC_FEATURES, *CATEGORY_FEATURES, *FLAG_FEATURES)
