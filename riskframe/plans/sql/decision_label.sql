SELECT log_id, predicted_churn, CASE WHEN predicted_churn = 1 THEN 'Will Churn' ELSE 'Will Stay' END AS label
FROM (SELECT DISTINCT ON (log_id) * FROM prediction_logs)
