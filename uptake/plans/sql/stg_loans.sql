-- uses: calendar
SELECT loan_id, account_id, decoded AS loan_date, amount AS loan_amount,
       duration AS loan_duration_months, payments AS monthly_payment, status AS loan_status
FROM bank_loan LEFT JOIN calendar USING (date)
