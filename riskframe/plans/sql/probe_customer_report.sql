WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs)
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day,
       CASE WHEN customer_id = '2745-STVOQ' THEN 'probe' ELSE 'customers' END AS account_group,
       count(*)::BIGINT AS n_rows, count(churn_probability)::BIGINT AS n_scored,
       min(churn_probability) AS min_probability, avg(churn_probability) AS mean_probability,
       max(churn_probability) AS max_probability, round(stddev_pop(churn_probability), 6) AS std_probability
FROM d GROUP BY ALL
