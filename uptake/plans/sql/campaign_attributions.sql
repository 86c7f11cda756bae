-- One row per feature of every usable attribution list. The names are in model order.
SELECT account_id, unnest(attributions) AS push, unnest(range(24)) AS place,
       unnest(['total_transaction_count', 'account_age_days', 'avg_monthly_transaction_count',
               'avg_transaction_amount', 'total_credit_amount', 'total_debit_amount',
               'credit_debit_ratio', 'avg_balance', 'balance_volatility', 'min_balance_ever',
               'days_since_last_transaction', 'transaction_trend', 'client_age',
               'district_avg_salary', 'district_unemployment_rate', 'district_crimes_count',
               'district_urban_ratio', 'standing_order_count', 'avg_standing_order_amount',
               'gender', 'statement_frequency', 'card_type', 'has_card', 'has_standing_order'])
           AS feature
FROM past_campaign
WHERE len(attributions) = 24 AND len([push FOR push IN attributions IF isfinite(push)]) = 24
