SELECT account_id, count(*) AS standing_order_count, avg(amount) AS avg_standing_order_amount
FROM bank_order GROUP BY account_id
