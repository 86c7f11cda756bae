SELECT account_id, CASE WHEN segment IS NOT NULL THEN round_even(gbt_score, 4) END AS score, segment
FROM (SELECT *, CASE WHEN isnan(gbt_score) OR gbt_score <= -0.001 THEN NULL
                     WHEN gbt_score <= 0.40 THEN 'Low'
                     WHEN gbt_score <= 0.70 THEN 'Medium'
                     WHEN gbt_score <= 1.001 THEN 'High' END AS segment
      FROM past_campaign)
