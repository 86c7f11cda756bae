-- uses: campaign_predictions
SELECT DISTINCT model, score AS threshold,
       count(*) FILTER (accepted = 1) OVER selected AS true_positives,
       count(*) FILTER (accepted = 0) OVER selected AS false_positives,
       avg(accepted) OVER selected AS precision_rate,
       true_positives / nullif(sum(accepted) OVER (PARTITION BY model), 0) AS recall_rate,
       false_positives / nullif(sum(1 - accepted) OVER (PARTITION BY model), 0)
           AS false_positive_rate
FROM campaign_predictions
WINDOW selected AS (PARTITION BY model ORDER BY score DESC)
