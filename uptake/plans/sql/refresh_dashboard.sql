-- uses: kpi_summary score_histogram targeting_display
-- uses: funnel_conversion top_features model_comparison
SELECT panel, row_count, ifnull(total, 0) AS total
FROM (SELECT 'kpi_summary', count(*), sum(accounts_scored)::DOUBLE FROM kpi_summary
      UNION ALL SELECT 'score_histogram', count(*), sum(accounts) FROM score_histogram
      UNION ALL SELECT 'targeting_display', count(*), sum(propensity_score) FROM targeting_display
      UNION ALL SELECT 'funnel_conversion', count(*), sum(accounts) FROM funnel_conversion
      UNION ALL SELECT 'top_features', count(*), sum(mean_abs_shap) FROM top_features
      UNION ALL SELECT 'model_comparison', count(*), sum(score) FROM model_comparison
     ) AS panels(panel, row_count, total)
