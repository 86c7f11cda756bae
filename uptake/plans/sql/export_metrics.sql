-- uses: campaign_metrics
SELECT round_even(COLUMNS(*), 4)
FROM (SELECT max(auc_roc) FILTER (model = 'lr') AS lr_auc_roc,
             max(pr_auc) FILTER (model = 'lr') AS lr_pr_auc,
             max(auc_roc) FILTER (model = 'gbt') AS gbt_auc_roc,
             max(pr_auc) FILTER (model = 'gbt') AS gbt_pr_auc
      FROM campaign_metrics)
