-- Every day that a YYMMDD integer can stand for.
SELECT strftime(range, '%y%m%d')::BIGINT AS date, range::DATE AS decoded
FROM range(DATE '1969-01-01', DATE '2069-01-01', INTERVAL 1 DAY)
