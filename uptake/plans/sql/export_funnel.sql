-- uses: funnel_stage_flags
SELECT count(*) AS accounts_opened, count(*) FILTER (is_active) AS active_accounts,
       count(*) FILTER (is_eligible) AS eligible_accounts,
       count(*) FILTER (is_adopted) AS adopted_accounts
FROM funnel_stage_flags
