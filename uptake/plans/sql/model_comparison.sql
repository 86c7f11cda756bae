-- uses: campaign_metrics
SELECT model, unnest(['AUC-ROC', 'PR-AUC']) AS metric,
       unnest([round_even(auc_roc, 4), round_even(pr_auc, 4)]) AS score
FROM campaign_metrics
