-- uses: propensity_mart
SELECT *, adopters / nullif(accounts, 0) AS adoption_rate
FROM (SELECT feature, feature_value, count(*) AS accounts,
             count(*) FILTER (adopted_credit_product = 1) AS adopters
      FROM (SELECT adopted_credit_product, gender, statement_frequency, card_type,
                   has_card::VARCHAR AS has_card, has_standing_order::VARCHAR AS has_standing_order
            FROM propensity_mart)
      UNPIVOT INCLUDE NULLS (
          feature_value FOR feature IN (COLUMNS(* EXCLUDE (adopted_credit_product))))
      GROUP BY ALL
      UNION ALL
      SELECT 'all', 'all', count(*), count(*) FILTER (adopted_credit_product = 1)
      FROM propensity_mart)
