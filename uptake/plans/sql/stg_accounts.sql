-- uses: calendar
SELECT account_id, district_id, frequency AS statement_frequency, decoded AS opened_date
FROM bank_account LEFT JOIN calendar USING (date)
