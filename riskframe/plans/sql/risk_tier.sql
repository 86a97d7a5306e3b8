WITH d AS (SELECT DISTINCT ON (log_id) log_id, churn_probability,
             round(CAST(CAST(churn_probability AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS p FROM prediction_logs)
SELECT log_id, churn_probability,
       CASE WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.35 THEN 'MEDIUM' WHEN p IS NOT NULL THEN 'LOW' END AS risk_tier
FROM d
