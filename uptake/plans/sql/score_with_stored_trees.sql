-- uses: feature_matrix
WITH RECURSIVE inputs AS (
    FROM (SELECT * EXCLUDE (gender, statement_frequency, card_type, adopted_credit_product)
                   REPLACE (if(has_card, 1, 0)::DOUBLE AS has_card,
                            if(has_standing_order, 1, 0)::DOUBLE AS has_standing_order)
          FROM feature_matrix)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (account_id))))
    UNION ALL BY NAME
    FROM (SELECT account_id, gender, statement_frequency, card_type FROM feature_matrix)
    UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (account_id))))
),
visits AS (
    SELECT account_id, unnest((SELECT list(DISTINCT tree_no) FROM tree_node)) AS tree_no,
           1 AS node_no
    FROM feature_matrix
    UNION ALL
    SELECT account_id, tree_no,
           CASE WHEN kind = 'numeric' AND number <= threshold THEN 2 * node_no
                WHEN kind = 'category' AND list_contains(categories, category) THEN 2 * node_no
                ELSE 2 * node_no + 1 END
    FROM visits JOIN tree_node USING (tree_no, node_no) JOIN inputs USING (account_id, feature)
    WHERE kind <> 'leaf'
)
SELECT account_id, sum(leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS raw_score
FROM visits JOIN tree_node USING (tree_no, node_no) WHERE kind = 'leaf' GROUP BY account_id
