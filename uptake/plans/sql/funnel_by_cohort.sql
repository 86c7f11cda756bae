-- uses: funnel_stage_flags stg_accounts
SELECT a3 AS region, year(opened_date)::INT AS opened_year, count(*) AS accounts_opened,
       count(*) FILTER (is_active) AS active_accounts,
       count(*) FILTER (is_eligible) AS eligible_accounts,
       count(*) FILTER (is_adopted) AS adopted_accounts,
       count(*) FILTER (is_eligible AND is_adopted) AS eligible_adopted,
       eligible_adopted / nullif(eligible_accounts, 0) AS adoption_rate
FROM funnel_stage_flags JOIN stg_accounts USING (account_id)
LEFT JOIN bank_district ON a1 = district_id
GROUP BY region, opened_year
