-- uses: campaign_predictions
SELECT model, least(floor(10 * score) + 1, 10)::INT AS bucket_no, count(*) AS accounts,
       avg(score) AS mean_score, avg(accepted) AS observed_rate
FROM campaign_predictions GROUP BY ALL
