WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs WHERE churn_probability IS NOT NULL)
SELECT source, model_version, count(*)::BIGINT AS n_scored,
       count(*) FILTER (WHERE predicted_churn = 1)::BIGINT AS predicted_churners,
       ((2 * (sum(churn_probability::DECIMAL(38,12)) * 1000000000000)::HUGEINT + count(churn_probability) * 100000000) // (2 * count(churn_probability) * 100000000)) / 10000.0 AS mean_probability
FROM d GROUP BY GROUPING SETS ((source, model_version), ())
