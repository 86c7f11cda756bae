-- uses: export_funnel
SELECT stage_no,
       ['Accounts opened', 'Active accounts', 'Eligible accounts',
        'Adopted credit product'][stage_no] AS stage,
       accounts, accounts / previous AS conversion, 1 - accounts / previous AS drop_off,
       if(stage_no = 1, '—',
          printf('%.1f%% of %s', round_even(1000 * accounts / previous, 0) / 10,
                 ['opened', 'active', 'eligible'][stage_no - 1])) AS conversion_text
FROM (SELECT stage_no, counts[stage_no] AS accounts, nullif(counts[stage_no - 1], 0) AS previous
      FROM (SELECT unnest([1, 2, 3, 4]) AS stage_no,
                   [accounts_opened, active_accounts, eligible_accounts, adopted_accounts] AS counts
            FROM export_funnel))
