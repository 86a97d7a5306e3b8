WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
x AS (SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, (epoch_us(ingested_at) - epoch_us(logged_at)) / 1000000.0 AS d FROM d)
SELECT day, count(*)::BIGINT AS n_rows, avg(CASE WHEN d > 3600 THEN 1.0 ELSE 0.0 END) AS late_hour_share,
       avg(CASE WHEN d > 86400 THEN 1.0 ELSE 0.0 END) AS late_day_share,
       avg(CASE WHEN d > 604800 THEN 1.0 ELSE 0.0 END) AS late_week_share, floor(max(d))::BIGINT AS max_delay_seconds
FROM x GROUP BY day
