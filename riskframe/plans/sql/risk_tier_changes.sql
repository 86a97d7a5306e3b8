WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL),
p AS (SELECT *, round(CAST(CAST(churn_probability AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS p FROM d),
t AS (SELECT *, CASE WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS to_tier FROM p),
b AS (SELECT *, lag(to_tier) OVER (PARTITION BY customer_id ORDER BY logged_at, log_id) AS from_tier FROM t),
s AS (SELECT *, lag(logged_at) OVER (PARTITION BY customer_id ORDER BY logged_at, log_id) AS held_since
      FROM b WHERE from_tier IS NULL OR from_tier <> to_tier)
SELECT customer_id, log_id, logged_at, churn_probability, from_tier, to_tier, held_since FROM s WHERE from_tier IS NOT NULL
