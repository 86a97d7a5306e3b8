WITH a AS (
  SELECT run_id, status, list_filter(metrics, lambda e: e.key = 'accuracy')[1].value AS accuracy FROM training_runs
)
SELECT run_id, status, accuracy, round(CAST(CAST(accuracy AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS rounded,
       coalesce(round(CAST(CAST(accuracy AS VARCHAR) AS DECIMAL(38,18)), 4) >= 0.75, false) AS passes_training,
       coalesce(round(CAST(CAST(accuracy AS VARCHAR) AS DECIMAL(38,18)), 4) >= 0.80, false) AS passes_promotion
FROM a
