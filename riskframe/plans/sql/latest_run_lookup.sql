WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id COLLATE "binary" DESC) AS rn,
         count(*) OVER (PARTITION BY experiment_id) AS n_runs
  FROM training_runs
)
SELECT experiment_id, run_id, start_time, status, n_runs::BIGINT AS n_runs,
       list_filter(metrics, lambda e: e.key = 'accuracy')[1].value AS accuracy,
       list_filter(metrics, lambda e: e.key = 'roc_auc')[1].value AS roc_auc,
       list_filter(metrics, lambda e: e.key = 'f1_score')[1].value AS f1_score,
       list_filter(params, lambda e: e.key = 'n_estimators')[1].value AS n_estimators,
       list_filter(params, lambda e: e.key = 'max_depth')[1].value AS max_depth
FROM r WHERE rn = 1
