-- uses: campaign_predictions
WITH ranked AS (
    SELECT score, accepted, row_number() OVER (ORDER BY score DESC, account_id) AS place,
           count(*) OVER () AS all_accounts, sum(accepted) OVER () AS all_takers
    FROM campaign_predictions WHERE model = 'gbt'
)
SELECT top_percent::INT AS top_percent, count(*) AS audience, min(score) AS min_score,
       count(*) FILTER (accepted = 1) AS takers, takers / nullif(all_takers, 0) AS captured,
       avg(accepted) / nullif(all_takers / all_accounts, 0) AS lift
FROM (SELECT *, unnest(range(10, 101, 10)) AS top_percent FROM ranked)
WHERE place <= ceil(all_accounts * top_percent / 100)
GROUP BY top_percent, all_accounts, all_takers
