WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs WHERE churn_probability IS NOT NULL),
t AS (SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, model_version, predicted_churn, churn_probability,
             round(CAST(CAST(churn_probability AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS p FROM d)
SELECT day, model_version, CASE WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       count(*)::BIGINT AS n, count(*) FILTER (WHERE predicted_churn = 1)::BIGINT AS churners,
       ((2 * (sum(churn_probability::DECIMAL(38,12)) * 1000000000000)::HUGEINT + count(churn_probability) * 100000000) // (2 * count(churn_probability) * 100000000)) / 10000.0 AS mean_probability
FROM t GROUP BY ALL
