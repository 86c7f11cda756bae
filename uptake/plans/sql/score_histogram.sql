-- uses: scored_accounts
SELECT bin_no, segment, (bin_no - 1) / 40 AS bin_start, count(*) AS accounts
FROM (SELECT segment, least(floor(40 * score::DECIMAL(9, 4)) + 1, 40)::INT AS bin_no
      FROM scored_accounts)
GROUP BY bin_no, segment
