-- The eight kinds of file, with their integer and their double columns.
SELECT * FROM (
    VALUES ('account', 'account.csv', ['account_id', 'district_id', 'date'], []),
           ('client', 'client.csv', ['client_id', 'birth_number', 'district_id'], []),
           ('disp', 'disp.csv', ['disp_id', 'client_id', 'account_id'], []),
           ('trans', 'trans.csv', ['trans_id', 'account_id', 'date', 'account'],
            ['amount', 'balance']),
           ('loan', 'loan.csv', ['loan_id', 'account_id', 'date', 'duration'],
            ['amount', 'payments']),
           ('card', 'card.csv', ['card_id', 'disp_id'], []),
           ('district', 'district.csv', ['a1'], []),
           ('order_', 'order.csv', ['order_id', 'account_id', 'account_to'], ['amount'])
) AS listed(table_name, file_name, integers, doubles)
