-- uses: scored_accounts
SELECT segment, feature, count(*) AS accounts, count(*) FILTER (driver_rank = 1) AS first_count,
       count(*) FILTER (impact > 0) AS up_count, count(*) FILTER (impact < 0) AS down_count,
       avg(abs(impact)) AS mean_abs_impact
FROM scored_accounts JOIN top_drivers USING (account_id) GROUP BY segment, feature
