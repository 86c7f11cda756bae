-- uses: campaign_predictions
-- ROC-AUC as the Mann-Whitney statistic, and average precision as the mean over the positives.
SELECT model, count(accepted) AS accounts, count(*) FILTER (accepted = 1) AS positives,
       count(*) FILTER (accepted = 0) AS negatives,
       (sum(mid_rank * accepted) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc_roc,
       CASE WHEN negatives > 0 THEN avg(hit_rate) FILTER (accepted = 1) END AS pr_auc,
       avg(score) AS mean_score, avg(accepted) AS positive_rate,
       abs(mean_score - positive_rate) AS calibration_gap
FROM (SELECT unnest(['lr', 'gbt']) AS model)
LEFT JOIN (SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
                  avg(accepted) OVER (PARTITION BY model ORDER BY score DESC) AS hit_rate
           FROM campaign_predictions
           WINDOW upward AS (PARTITION BY model ORDER BY score)) USING (model)
GROUP BY model
