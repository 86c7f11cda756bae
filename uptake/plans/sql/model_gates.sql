-- uses: campaign_metrics score_validity
SELECT gate, observed, bound,
       CASE WHEN gate LIKE 'scores%' THEN observed = bound
            WHEN gate = 'calibration_gap' THEN observed < bound
            ELSE observed > bound END IS TRUE AS passed
FROM (SELECT 'scores_in_range', count(*)::DOUBLE, 0::DOUBLE FROM score_validity WHERE model = 'gbt'
      UNION ALL SELECT 'scores_present', count(*), 0
      FROM score_validity WHERE model = 'gbt' AND problem IN ('missing', 'nan')
      UNION ALL SELECT 'beats_baseline', max(auc_roc) FILTER (model = 'gbt'),
                       max(auc_roc) FILTER (model = 'lr') FROM campaign_metrics
      UNION ALL SELECT 'minimum_auc', auc_roc, 0.65 FROM campaign_metrics WHERE model = 'gbt'
      UNION ALL SELECT 'calibration_gap', calibration_gap, 0.10
      FROM campaign_metrics WHERE model = 'gbt'
     ) AS gates(gate, observed, bound)
