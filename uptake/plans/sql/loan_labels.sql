SELECT loan_id, account_id, MAP {'A': 1, 'B': -1, 'C': 1, 'D': -1}[status] AS label_raw
FROM bank_loan
