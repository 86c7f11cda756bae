-- uses: campaign_attributions
SELECT feature, avg(abs(push)) AS mean_abs_shap,
       row_number() OVER (ORDER BY mean_abs_shap DESC, feature)::INT AS importance_rank
FROM campaign_attributions GROUP BY feature
