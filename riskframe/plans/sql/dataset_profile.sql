WITH r AS (
  SELECT coalesce(Contract, 'nan') AS contract_text, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM subscribers
)
SELECT contract_text, count(*)::BIGINT AS n_rows, 21 AS n_columns,
       round(CAST(CAST(avg(y) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS churn_rate
FROM r GROUP BY GROUPING SETS ((contract_text), ())
