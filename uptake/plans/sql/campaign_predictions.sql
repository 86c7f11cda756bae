-- Both models' scores of the accounts with a known outcome and two valid scores.
SELECT account_id, accepted, unnest(['lr', 'gbt']) AS model, unnest([lr_score, gbt_score]) AS score
FROM past_campaign
WHERE accepted IN (0, 1) AND lr_score BETWEEN 0 AND 1 AND gbt_score BETWEEN 0 AND 1
  AND NOT isnan(lr_score + gbt_score)
