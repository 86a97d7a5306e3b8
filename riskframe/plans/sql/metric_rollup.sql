WITH pts AS (SELECT DISTINCT ON (point_id) * FROM metric_points), clean AS (SELECT * FROM pts WHERE value IS NOT NULL)
SELECT metric_name, dimension_value, to_timestamp(floor(epoch_us(metric_ts) / 3600000000) * 3600) AS period_start, 'avg' AS stat, avg(value) AS value, max(value) AS max_value, count(*)::BIGINT AS n_points
FROM clean WHERE metric_name = 'ModelAccuracy' GROUP BY ALL
UNION ALL
SELECT metric_name, dimension_value, to_timestamp(floor(epoch_us(metric_ts) / 300000000) * 300) AS period_start, 'p99' AS stat, quantile_cont(value, 0.99) AS value, max(value) AS max_value, count(*)::BIGINT AS n_points
FROM clean WHERE metric_name = 'PredictLatencyP99' GROUP BY ALL
