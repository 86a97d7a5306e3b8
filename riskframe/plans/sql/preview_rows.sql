SELECT customerID, Contract, tenure, MonthlyCharges, TotalCharges, Churn
FROM subscribers
ORDER BY customerID COLLATE "binary" NULLS FIRST, gender NULLS FIRST, SeniorCitizen NULLS FIRST, Partner NULLS FIRST,
         Dependents NULLS FIRST, tenure NULLS FIRST, PhoneService NULLS FIRST, MultipleLines NULLS FIRST,
         InternetService NULLS FIRST, OnlineSecurity NULLS FIRST, OnlineBackup NULLS FIRST,
         DeviceProtection NULLS FIRST, TechSupport NULLS FIRST, StreamingTV NULLS FIRST,
         StreamingMovies NULLS FIRST, Contract NULLS FIRST, PaperlessBilling NULLS FIRST,
         PaymentMethod NULLS FIRST, MonthlyCharges NULLS FIRST, TotalCharges NULLS FIRST, Churn NULLS FIRST
LIMIT 8
