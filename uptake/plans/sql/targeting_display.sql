-- uses: scored_accounts
SELECT row_number() OVER (ORDER BY score DESC, account_id) AS target_rank, account_id,
       score AS propensity_score, segment, shap_1_name AS driver_1, shap_1_value AS impact_1,
       shap_2_name AS driver_2, shap_2_value AS impact_2,
       shap_3_name AS driver_3, shap_3_value AS impact_3
FROM scored_accounts WHERE segment IN ('High', 'Medium')
