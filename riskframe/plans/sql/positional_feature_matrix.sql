WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
f AS (SELECT log_id, [gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
                      OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
                      PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges]::DOUBLE[] AS v FROM d)
SELECT log_id, CASE WHEN list_count(v) = 19 THEN v END AS features, list_count(v) = 19 AS ok FROM f
