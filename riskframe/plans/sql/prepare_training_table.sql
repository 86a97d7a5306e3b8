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
)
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
