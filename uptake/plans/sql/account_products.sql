-- uses: latest_owner_card standing_order_stats
SELECT account_id, card.has_card IS NOT NULL AS has_card, ifnull(card_type, 'none') AS card_type,
       stats.standing_order_count IS NOT NULL AS has_standing_order,
       ifnull(stats.standing_order_count, 0) AS standing_order_count,
       ifnull(stats.avg_standing_order_amount, 0) AS avg_standing_order_amount
FROM bank_account
LEFT JOIN latest_owner_card AS card USING (account_id)
LEFT JOIN standing_order_stats AS stats USING (account_id)
