-- uses: model_keys
SELECT model_name, column_name, id AS key_value, count(*) AS row_count
FROM model_keys WHERE id IS NOT NULL AND model_name <> 'account_transactions'
GROUP BY ALL HAVING row_count > 1
