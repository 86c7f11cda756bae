-- uses: numeric_features
SELECT feature, ifnull(list_count(cells), 0) AS value_count,
       ifnull(len(cells) - list_count(cells), 0) AS null_count, list_min(cells) AS min_value,
       list_median(cells) AS median_value, list_max(cells) AS max_value
FROM (SELECT list(COLUMNS(* EXCLUDE (account_id))) FROM numeric_features)
UNPIVOT INCLUDE NULLS (cells FOR feature IN (COLUMNS(*)))
