WITH logs AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
h AS (
  SELECT to_timestamp(floor(epoch_us(logged_at) / 3600000000) * 3600) AS period_start, avg(CASE WHEN predicted_churn = (CASE WHEN outcome = 'Yes' THEN 1 ELSE 0 END) THEN 1.0 ELSE 0.0 END) AS value, count(*) AS n
  FROM logs WHERE outcome IS NOT NULL AND predicted_churn IS NOT NULL GROUP BY 1
),
accuracy_p AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 3600 SECOND)) AS period_start FROM h
), accuracy_s AS (
  SELECT 'accuracy' AS rule, p.period_start, v.value, coalesce(v.value < 0.80, false) AS breach
  FROM accuracy_p p LEFT JOIN h v USING (period_start)
), accuracy_st AS (
  SELECT *, CASE WHEN sum(breach::INTEGER) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                 THEN 'ALARM' ELSE 'OK' END AS state
  FROM accuracy_s
)
SELECT s.period_start AS hour_start, coalesce(h.n, 0)::BIGINT AS n, s.value AS accuracy, s.breach, s.state
FROM accuracy_st s LEFT JOIN h USING (period_start)
