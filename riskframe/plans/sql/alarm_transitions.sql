WITH codes AS (
WITH long AS (
  UNPIVOT (SELECT coalesce(gender, 'nan') AS gender, coalesce(Partner, 'nan') AS Partner,
                  coalesce(Dependents, 'nan') AS Dependents, coalesce(PhoneService, 'nan') AS PhoneService,
                  coalesce(MultipleLines, 'nan') AS MultipleLines, coalesce(InternetService, 'nan') AS InternetService,
                  coalesce(OnlineSecurity, 'nan') AS OnlineSecurity, coalesce(OnlineBackup, 'nan') AS OnlineBackup,
                  coalesce(DeviceProtection, 'nan') AS DeviceProtection, coalesce(TechSupport, 'nan') AS TechSupport,
                  coalesce(StreamingTV, 'nan') AS StreamingTV, coalesce(StreamingMovies, 'nan') AS StreamingMovies,
                  coalesce(Contract, 'nan') AS Contract, coalesce(PaperlessBilling, 'nan') AS PaperlessBilling,
                  coalesce(PaymentMethod, 'nan') AS PaymentMethod
           FROM subscribers)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), counts AS (
  SELECT column_name, value, count(*)::BIGINT AS n_rows FROM long GROUP BY ALL
)
SELECT column_name, value,
       (dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1)::INTEGER AS code, n_rows
FROM counts
), med AS (
  SELECT quantile_cont(CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                            THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END, 0.5) AS m
  FROM subscribers
),
prepared AS (
SELECT s.customerID,
       (SELECT c.code FROM codes c WHERE c.column_name = 'gender' AND c.value = coalesce(s.gender, 'nan'))::INTEGER AS gender,
       s.SeniorCitizen AS SeniorCitizen,
       (SELECT c.code FROM codes c WHERE c.column_name = 'Partner' AND c.value = coalesce(s.Partner, 'nan'))::INTEGER AS Partner,
       (SELECT c.code FROM codes c WHERE c.column_name = 'Dependents' AND c.value = coalesce(s.Dependents, 'nan'))::INTEGER AS Dependents,
       s.tenure AS tenure,
       (SELECT c.code FROM codes c WHERE c.column_name = 'PhoneService' AND c.value = coalesce(s.PhoneService, 'nan'))::INTEGER AS PhoneService,
       (SELECT c.code FROM codes c WHERE c.column_name = 'MultipleLines' AND c.value = coalesce(s.MultipleLines, 'nan'))::INTEGER AS MultipleLines,
       (SELECT c.code FROM codes c WHERE c.column_name = 'InternetService' AND c.value = coalesce(s.InternetService, 'nan'))::INTEGER AS InternetService,
       (SELECT c.code FROM codes c WHERE c.column_name = 'OnlineSecurity' AND c.value = coalesce(s.OnlineSecurity, 'nan'))::INTEGER AS OnlineSecurity,
       (SELECT c.code FROM codes c WHERE c.column_name = 'OnlineBackup' AND c.value = coalesce(s.OnlineBackup, 'nan'))::INTEGER AS OnlineBackup,
       (SELECT c.code FROM codes c WHERE c.column_name = 'DeviceProtection' AND c.value = coalesce(s.DeviceProtection, 'nan'))::INTEGER AS DeviceProtection,
       (SELECT c.code FROM codes c WHERE c.column_name = 'TechSupport' AND c.value = coalesce(s.TechSupport, 'nan'))::INTEGER AS TechSupport,
       (SELECT c.code FROM codes c WHERE c.column_name = 'StreamingTV' AND c.value = coalesce(s.StreamingTV, 'nan'))::INTEGER AS StreamingTV,
       (SELECT c.code FROM codes c WHERE c.column_name = 'StreamingMovies' AND c.value = coalesce(s.StreamingMovies, 'nan'))::INTEGER AS StreamingMovies,
       (SELECT c.code FROM codes c WHERE c.column_name = 'Contract' AND c.value = coalesce(s.Contract, 'nan'))::INTEGER AS Contract,
       (SELECT c.code FROM codes c WHERE c.column_name = 'PaperlessBilling' AND c.value = coalesce(s.PaperlessBilling, 'nan'))::INTEGER AS PaperlessBilling,
       (SELECT c.code FROM codes c WHERE c.column_name = 'PaymentMethod' AND c.value = coalesce(s.PaymentMethod, 'nan'))::INTEGER AS PaymentMethod,
       s.MonthlyCharges AS MonthlyCharges,
       coalesce(CASE WHEN regexp_full_match(trim(s.TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(s.TotalCharges, ' ') AS DOUBLE) END, med.m) AS TotalCharges,
       CASE WHEN s.Churn = 'Yes' THEN 1 ELSE 0 END::INTEGER AS Churn
FROM subscribers s, med
),
logs AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
cur AS (SELECT CAST(timezone('UTC', logged_at) AS DATE) AS g, * FROM logs),
ref_long AS (
  SELECT u.column_name, u.value FROM prepared, LATERAL (VALUES
    ('gender', prepared.gender::DOUBLE),
    ('SeniorCitizen', prepared.SeniorCitizen::DOUBLE),
    ('Partner', prepared.Partner::DOUBLE),
    ('Dependents', prepared.Dependents::DOUBLE),
    ('tenure', prepared.tenure::DOUBLE),
    ('PhoneService', prepared.PhoneService::DOUBLE),
    ('MultipleLines', prepared.MultipleLines::DOUBLE),
    ('InternetService', prepared.InternetService::DOUBLE),
    ('OnlineSecurity', prepared.OnlineSecurity::DOUBLE),
    ('OnlineBackup', prepared.OnlineBackup::DOUBLE),
    ('DeviceProtection', prepared.DeviceProtection::DOUBLE),
    ('TechSupport', prepared.TechSupport::DOUBLE),
    ('StreamingTV', prepared.StreamingTV::DOUBLE),
    ('StreamingMovies', prepared.StreamingMovies::DOUBLE),
    ('Contract', prepared.Contract::DOUBLE),
    ('PaperlessBilling', prepared.PaperlessBilling::DOUBLE),
    ('PaymentMethod', prepared.PaymentMethod::DOUBLE),
    ('MonthlyCharges', prepared.MonthlyCharges::DOUBLE),
    ('TotalCharges', prepared.TotalCharges::DOUBLE)
  ) u(column_name, value) WHERE u.value IS NOT NULL
),
cur_long AS (
  SELECT cur.g, u.column_name, u.value FROM cur, LATERAL (VALUES
    ('gender', cur.gender::DOUBLE),
    ('SeniorCitizen', cur.SeniorCitizen::DOUBLE),
    ('Partner', cur.Partner::DOUBLE),
    ('Dependents', cur.Dependents::DOUBLE),
    ('tenure', cur.tenure::DOUBLE),
    ('PhoneService', cur.PhoneService::DOUBLE),
    ('MultipleLines', cur.MultipleLines::DOUBLE),
    ('InternetService', cur.InternetService::DOUBLE),
    ('OnlineSecurity', cur.OnlineSecurity::DOUBLE),
    ('OnlineBackup', cur.OnlineBackup::DOUBLE),
    ('DeviceProtection', cur.DeviceProtection::DOUBLE),
    ('TechSupport', cur.TechSupport::DOUBLE),
    ('StreamingTV', cur.StreamingTV::DOUBLE),
    ('StreamingMovies', cur.StreamingMovies::DOUBLE),
    ('Contract', cur.Contract::DOUBLE),
    ('PaperlessBilling', cur.PaperlessBilling::DOUBLE),
    ('PaymentMethod', cur.PaymentMethod::DOUBLE),
    ('MonthlyCharges', cur.MonthlyCharges::DOUBLE),
    ('TotalCharges', cur.TotalCharges::DOUBLE)
  ) u(column_name, value) WHERE u.value IS NOT NULL
),
ref_m AS (SELECT column_name, avg(value) AS ref_mean, stddev_samp(value) AS ref_std, stddev_pop(value) AS ref_pop_std, count(*) AS n_ref FROM ref_long GROUP BY column_name),
cur_m AS (SELECT g.g, f.column_name, (SELECT avg(c.value) FROM cur_long c WHERE c.g = g.g AND c.column_name = f.column_name) AS cur_mean FROM (SELECT DISTINCT g FROM cur) g, (SELECT DISTINCT column_name FROM ref_m) f),
ms AS (
  SELECT m.g, m.column_name, r.ref_mean, r.ref_std, m.cur_mean,
         CASE WHEN r.ref_std > 0 AND m.cur_mean IS NOT NULL THEN abs(m.cur_mean - r.ref_mean) / r.ref_std END AS shift
  FROM cur_m m JOIN ref_m r USING (column_name)
),
sm AS (
  SELECT g, count(*) FILTER (WHERE coalesce(shift > 2.0, false))::BIGINT AS drifted_columns, count(*)::BIGINT AS total_columns
  FROM ms GROUP BY g
), su AS (
  SELECT g, drifted_columns, total_columns, drifted_columns / greatest(total_columns, 1) AS share FROM sm
),
drift_v AS (SELECT CAST(g AS TIMESTAMPTZ) AS period_start, max(round(CAST(CAST(share AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE) AS value FROM su GROUP BY 1),
pts AS (SELECT DISTINCT ON (point_id) * FROM metric_points), clean AS (SELECT * FROM pts WHERE value IS NOT NULL),
acc_v AS (
  SELECT to_timestamp(floor(epoch_us(metric_ts) / 3600000000) * 3600) AS period_start, avg(value) AS value FROM clean
  WHERE metric_name = 'ModelAccuracy' AND dimension_value = 'churn-classifier' GROUP BY 1
),
lat_v AS (
  SELECT to_timestamp(floor(epoch_us(metric_ts) / 300000000) * 300) AS period_start, quantile_cont(value, 0.99) AS value FROM clean
  WHERE metric_name = 'PredictLatencyP99' AND dimension_value = 'predict' GROUP BY 1
),
accuracy_p AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 3600 SECOND)) AS period_start FROM acc_v
), accuracy_s AS (
  SELECT 'accuracy' AS rule, p.period_start, v.value, coalesce(v.value < 0.80, false) AS breach
  FROM accuracy_p p LEFT JOIN acc_v v USING (period_start)
), accuracy_st AS (
  SELECT *, CASE WHEN sum(breach::INTEGER) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                 THEN 'ALARM' ELSE 'OK' END AS state
  FROM accuracy_s
),
latency_p AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 300 SECOND)) AS period_start FROM lat_v
), latency_s AS (
  SELECT 'latency' AS rule, p.period_start, v.value, coalesce(v.value > 2000, false) AS breach
  FROM latency_p p LEFT JOIN lat_v v USING (period_start)
), latency_st AS (
  SELECT *, CASE WHEN sum(breach::INTEGER) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
                 THEN 'ALARM' ELSE 'OK' END AS state
  FROM latency_s
),
drift_p AS (
  SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 86400 SECOND)) AS period_start FROM drift_v
), drift_s AS (
  SELECT 'drift' AS rule, p.period_start, v.value, coalesce(v.value > 0.20, false) AS breach
  FROM drift_p p LEFT JOIN drift_v v USING (period_start)
), drift_st AS (
  SELECT *, CASE WHEN sum(breach::INTEGER) OVER (ORDER BY period_start ROWS BETWEEN 0 PRECEDING AND CURRENT ROW) = 1
                 THEN 'ALARM' ELSE 'OK' END AS state
  FROM drift_s
),
allst AS (SELECT rule, period_start, value, breach, state FROM accuracy_st UNION ALL SELECT rule, period_start, value, breach, state FROM latency_st
          UNION ALL SELECT rule, period_start, value, breach, state FROM drift_st),
tr AS (SELECT *, CASE WHEN state = 'ALARM' AND coalesce(lag(state) OVER (PARTITION BY rule ORDER BY period_start), 'OK') = 'OK' THEN 'ALARM'
  WHEN state = 'OK' AND coalesce(lag(state) OVER (PARTITION BY rule ORDER BY period_start), 'OK') = 'ALARM' AND rule IN ('drift') THEN 'OK' END AS transition FROM allst)
SELECT rule, period_start, transition AS kind, state AS state_now FROM tr WHERE transition IS NOT NULL
UNION ALL
SELECT rule, max(period_start) AS period_start, 'CURRENT' AS kind, arg_max(state, period_start) AS state_now FROM tr GROUP BY rule
