WITH pts AS (SELECT DISTINCT ON (point_id) * FROM metric_points), clean AS (SELECT * FROM pts WHERE value IS NOT NULL),
acc_v AS (
  SELECT to_timestamp(floor(epoch_us(metric_ts) / 3600000000) * 3600) AS period_start, avg(value) AS value FROM clean
  WHERE metric_name = 'ModelAccuracy' AND dimension_value = 'churn-classifier' GROUP BY 1
),
lat_v AS (
  SELECT to_timestamp(floor(epoch_us(metric_ts) / 300000000) * 300) AS period_start, quantile_cont(value, 0.99) AS value FROM clean
  WHERE metric_name = 'PredictLatencyP99' AND dimension_value = 'predict' GROUP BY 1
),
accuracy_p AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 3600 SECOND)) AS period_start FROM acc_v
), accuracy_s AS (
  SELECT 'accuracy' AS rule, p.period_start, v.value, coalesce(v.value < 0.80, false) AS breach
  FROM accuracy_p p LEFT JOIN acc_v v USING (period_start)
), accuracy_st AS (
  SELECT *, CASE WHEN sum(breach::INTEGER) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                 THEN 'ALARM' ELSE 'OK' END AS state
  FROM accuracy_s
),
latency_p AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 300 SECOND)) AS period_start FROM lat_v
), latency_s AS (
  SELECT 'latency' AS rule, p.period_start, v.value, coalesce(v.value > 2000, false) AS breach
  FROM latency_p p LEFT JOIN lat_v v USING (period_start)
), latency_st AS (
  SELECT *, CASE WHEN sum(breach::INTEGER) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                 THEN 'ALARM' ELSE 'OK' END AS state
  FROM latency_s
)
SELECT rule, period_start, value, breach, state FROM accuracy_st UNION ALL SELECT rule, period_start, value, breach, state FROM latency_st
