-- uses: campaign_metrics
SELECT model, positive_rate, pr_auc FROM campaign_metrics
