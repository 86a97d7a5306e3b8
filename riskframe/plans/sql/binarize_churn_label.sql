SELECT customerID, Churn,
       CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END::INTEGER AS churn_strict,
       CASE WHEN lower(regexp_replace(Churn, '^\s+|\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END::INTEGER AS churn_lenient
FROM subscribers
