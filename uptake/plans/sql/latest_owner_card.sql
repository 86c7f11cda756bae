-- uses: stg_cards
SELECT DISTINCT ON (account_id) account_id, card_type, issued_date, true AS has_card
FROM stg_cards JOIN bank_disp USING (disp_id)
WHERE type = 'OWNER'
ORDER BY account_id, issued_date DESC NULLS LAST, card_id DESC
