WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
s AS (SELECT * FROM d WHERE customer_id IS NOT NULL AND churn_probability IS NOT NULL),
l AS (SELECT customer_id, arg_max(struct_pack(logged_at := logged_at, churn_probability := churn_probability),
                                  struct_pack(t := logged_at, i := log_id)) AS r
      FROM s GROUP BY customer_id),
t AS (SELECT customer_id, r.logged_at AS logged_at, r.churn_probability AS churn_probability,
             round(CAST(CAST(r.churn_probability AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS p FROM l),
tt AS (SELECT *, CASE WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier FROM t)
SELECT tt.customer_id, tt.logged_at, tt.churn_probability, tt.risk_tier, pb.action_rank, pb.action_code, pb.action_text
FROM tt JOIN retention_playbook pb USING (risk_tier)
