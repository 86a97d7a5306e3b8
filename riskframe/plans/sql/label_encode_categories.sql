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
