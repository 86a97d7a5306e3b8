WITH q AS (
  SELECT model_name, run_id, start_time, list_filter(metrics, lambda e: e.key = 'accuracy')[1].value AS accuracy
  FROM training_runs
  WHERE status = 'FINISHED'
    AND round(CAST(CAST(list_filter(metrics, lambda e: e.key = 'accuracy')[1].value AS VARCHAR) AS DECIMAL(38,18)), 4) >= 0.80
), v AS (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id COLLATE "binary") AS version,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM q
)
SELECT model_name, version::BIGINT AS version, run_id, start_time, accuracy, version = n AS is_latest FROM v
