-- uses: scored_accounts
SELECT count(*) FILTER (segment IN ('High', 'Medium')) AS audience, count(*) AS total_accounts
FROM scored_accounts
