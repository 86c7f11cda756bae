-- uses: campaign_metrics
SELECT model, positives, negatives, auc_roc FROM campaign_metrics
