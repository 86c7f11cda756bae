-- uses: account_owner
SELECT account_id, gender, client_age, statement_frequency, COLUMNS('^district_[^i]'), opened_date
FROM account_owner
