-- uses: campaign_predictions
SELECT region, count(*) AS accounts, count(*) FILTER (accepted = 1) AS positives,
       (sum(mid_rank * accepted) - positives * (positives + 1) / 2)
           / nullif(positives * (accounts - positives), 0) AS auc_roc,
       CASE WHEN accounts > positives THEN avg(hit_rate) FILTER (accepted = 1) END AS pr_auc,
       abs(avg(score) - avg(accepted)) AS calibration_gap
FROM (SELECT a3 AS region, score, accepted,
             (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
             avg(accepted) OVER (PARTITION BY a3 ORDER BY score DESC) AS hit_rate
      FROM campaign_predictions
      LEFT JOIN bank_account USING (account_id) LEFT JOIN bank_district ON a1 = district_id
      WHERE model = 'gbt'
      WINDOW upward AS (PARTITION BY a3 ORDER BY score))
GROUP BY region
