-- uses: propensity_mart
SELECT account_id,
       COLUMNS(* EXCLUDE (account_id, gender, statement_frequency, card_type, has_card,
                          has_standing_order, adopted_credit_product))::DOUBLE
FROM propensity_mart
