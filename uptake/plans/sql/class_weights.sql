-- uses: propensity_mart
WITH classes AS (
    SELECT adopted_credit_product, count(*) AS n,
           (2 * n + 5) // 10 AS test, (n - test + 2) // 4 AS cal
    FROM propensity_mart GROUP BY adopted_credit_product
),
sizes AS (
    SELECT *, sum(row_count) OVER (PARTITION BY split) AS split_rows
    FROM (SELECT unnest(['train', 'cal', 'test']) AS split, adopted_credit_product,
                 unnest([n - test - cal, cal, test]) AS row_count
          FROM classes)
    WHERE row_count > 0
)
SELECT split, adopted_credit_product, row_count, row_count / split_rows AS class_share,
       CASE WHEN split = 'train' THEN split_rows / (2 * row_count) END AS baseline_weight,
       CASE WHEN split = 'train'
            THEN if(adopted_credit_product = 1, (split_rows - row_count) / row_count, 1)
       END AS tree_weight
FROM sizes
