-- uses: export_funnel
SELECT * REPLACE (
    (SELECT count(*) FROM funnel_stage_flags WHERE is_eligible AND is_adopted) AS adopted_accounts)
FROM export_funnel
