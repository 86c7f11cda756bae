-- uses: segment_scores top_drivers score_validity
SELECT account_id, score, segment, names[1] AS shap_1_name, impacts[1] AS shap_1_value,
       names[2] AS shap_2_name, impacts[2] AS shap_2_value,
       names[3] AS shap_3_name, impacts[3] AS shap_3_value
FROM segment_scores
ANTI JOIN (FROM score_validity WHERE model = 'gbt') USING (account_id)
LEFT JOIN (SELECT account_id, list(feature ORDER BY driver_rank) AS names,
                  list(impact ORDER BY driver_rank) AS impacts
           FROM top_drivers GROUP BY account_id) USING (account_id)
