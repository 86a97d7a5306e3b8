WITH d AS (SELECT DISTINCT * FROM subscribers),
k AS (
  SELECT lower(trim(Contract, ' ')) AS c, lower(trim(InternetService, ' ')) AS i, Contract, InternetService,
         CASE WHEN lower(regexp_replace(Churn, '^\s+|\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END AS y
  FROM d
)
SELECT min(Contract COLLATE "binary") AS contract, min(InternetService COLLATE "binary") AS internet_service,
       count(*)::BIGINT AS customers, sum(y)::BIGINT AS churners,
       round(CAST(CAST(sum(y) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS churn_rate
FROM k GROUP BY c, i
