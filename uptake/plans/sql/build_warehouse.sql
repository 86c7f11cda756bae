-- uses: stg_dispositions stg_loans stg_orders account_demographics propensity_mart export_funnel
SELECT model_name, layer, layer IN ('features', 'mart') AS is_stored, row_count
FROM (SELECT 'stg_accounts', 'staging', count(*) FROM stg_accounts
      UNION ALL SELECT 'stg_clients', 'staging', count(*) FROM stg_clients
      UNION ALL SELECT 'stg_dispositions', 'staging', count(*) FROM stg_dispositions
      UNION ALL SELECT 'stg_transactions', 'staging', count(*) FROM stg_transactions
      UNION ALL SELECT 'stg_loans', 'staging', count(*) FROM stg_loans
      UNION ALL SELECT 'stg_cards', 'staging', count(*) FROM stg_cards
      UNION ALL SELECT 'stg_districts', 'staging', count(*) FROM stg_districts
      UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM stg_orders
      UNION ALL SELECT 'account_owner', 'intermediate', count(*) FROM account_owner
      UNION ALL SELECT 'account_transactions', 'intermediate', count(*) FROM account_transactions
      UNION ALL SELECT 'latest_owner_card', 'intermediate', count(*) FROM latest_owner_card
      UNION ALL SELECT 'transaction_features', 'features', count(*) FROM transaction_features
      UNION ALL SELECT 'account_demographics', 'features', count(*) FROM account_demographics
      UNION ALL SELECT 'account_products', 'features', count(*) FROM account_products
      UNION ALL SELECT 'propensity_mart', 'mart', count(*) FROM propensity_mart
      UNION ALL SELECT 'funnel', 'mart', count(*) FROM export_funnel
     ) AS counted(model_name, layer, row_count)
