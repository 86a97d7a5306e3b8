WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
e AS (SELECT model_version, CASE WHEN outcome = 'Yes' THEN 1 ELSE 0 END AS y, predicted_churn AS p
      FROM d WHERE outcome IS NOT NULL AND predicted_churn IS NOT NULL)
SELECT model_version,
       count(*) FILTER (WHERE y = 0 AND p = 0)::BIGINT AS tn, count(*) FILTER (WHERE y = 0 AND p = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE y = 1 AND p = 0)::BIGINT AS fn, count(*) FILTER (WHERE y = 1 AND p = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE p IN (0, 1))::BIGINT AS n
FROM e GROUP BY model_version
