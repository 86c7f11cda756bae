-- uses: propensity_mart
SELECT account_id, gender, statement_frequency, card_type,
       if(gender IS NULL, 0, dense_rank() OVER (ORDER BY gender))::INT - 1 AS gender_code,
       if(statement_frequency IS NULL, 0, dense_rank() OVER (ORDER BY statement_frequency))::INT - 1
           AS statement_frequency_code,
       if(card_type IS NULL, 0, dense_rank() OVER (ORDER BY card_type))::INT - 1 AS card_type_code
FROM propensity_mart
