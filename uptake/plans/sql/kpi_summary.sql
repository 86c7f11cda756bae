-- uses: scored_accounts export_metrics
SELECT *, format('{:,}', accounts_scored) AS accounts_scored_text,
       format('{:,}', high_propensity) AS high_propensity_text,
       printf('%.3f', gbt_auc_roc) AS gbt_auc_roc_text,
       printf('%.3f', gbt_pr_auc) AS gbt_pr_auc_text
FROM (SELECT (SELECT count(*) FROM scored_accounts) AS accounts_scored,
             (SELECT count(*) FROM scored_accounts WHERE score >= 0.70) AS high_propensity,
             gbt_auc_roc, gbt_pr_auc
      FROM export_metrics)
