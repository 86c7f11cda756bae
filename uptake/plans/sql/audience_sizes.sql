-- uses: scored_accounts
SELECT segments, min_percent,
       (SELECT count(*) FROM scored_accounts
        WHERE contains(segments, segment)
          AND 100 * score::DECIMAL(9, 4) >= min_percent) AS audience,
       (SELECT count(*) FROM scored_accounts) AS total_accounts
FROM (SELECT unnest(['High', 'Medium', 'Low', 'High+Medium', 'High+Low', 'Medium+Low',
                     'High+Medium+Low']) AS segments, range::INT AS min_percent
      FROM range(101))
