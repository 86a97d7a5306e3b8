SELECT DISTINCT ON (log_id) log_id, logged_at, customer_id, model_version, churn_probability
FROM prediction_logs
WHERE logged_at >= TIMESTAMPTZ '2026-01-15 00:00:00+00' AND logged_at < TIMESTAMPTZ '2026-01-16 00:00:00+00'
