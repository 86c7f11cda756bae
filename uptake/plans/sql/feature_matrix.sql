-- uses: numeric_features
SELECT filled.*, gender, statement_frequency, card_type, has_card, has_standing_order,
       adopted_credit_product
FROM (SELECT account_id,
             coalesce(COLUMNS(* EXCLUDE (account_id)),
                      median(COLUMNS(* EXCLUDE (account_id))) OVER ())
      FROM numeric_features) AS filled
JOIN propensity_mart USING (account_id)
