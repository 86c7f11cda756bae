SELECT account_id, model,
       CASE WHEN score IS NULL THEN 'missing' WHEN isnan(score) THEN 'nan'
            WHEN score < 0 THEN 'below_zero' WHEN score > 1 THEN 'above_one' END AS problem
FROM (SELECT account_id, unnest(['lr', 'gbt']) AS model, unnest([lr_score, gbt_score]) AS score
      FROM past_campaign)
WHERE problem IS NOT NULL
