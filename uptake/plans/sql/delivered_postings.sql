-- uses: accepted_lines
SELECT file_id, line_no, try_cast(cells['trans_id'] AS BIGINT) AS trans_id,
       try_cast(cells['account_id'] AS BIGINT) AS account_id,
       try_cast(cells['date'] AS BIGINT) AS date, cells['type'] AS type,
       cells['operation'] AS operation, try_cast(cells['amount'] AS DOUBLE) AS amount,
       try_cast(cells['balance'] AS DOUBLE) AS balance, cells['k_symbol'] AS k_symbol,
       cells['bank'] AS bank, try_cast(cells['account'] AS BIGINT) AS account
FROM accepted_lines WHERE file_name = 'trans.csv'
