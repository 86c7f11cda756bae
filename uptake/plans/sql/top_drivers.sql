-- uses: campaign_attributions
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY abs(push) DESC, place DESC)::INT
           AS driver_rank,
       feature, round_even(push, 4) AS impact
FROM campaign_attributions QUALIFY driver_rank <= 3
