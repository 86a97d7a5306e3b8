WITH d AS (
  SELECT experiment_id, status, (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS s
  FROM training_runs WHERE end_time IS NOT NULL
)
SELECT experiment_id, status, count(*)::BIGINT AS n_runs, avg(s) AS mean_seconds, min(s)::DOUBLE AS min_seconds,
       max(s)::DOUBLE AS max_seconds
FROM d GROUP BY ALL
