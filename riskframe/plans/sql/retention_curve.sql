WITH d AS (SELECT DISTINCT ON (customerID) * FROM subscribers),
c AS (SELECT Contract AS contract, tenure, count(*) AS n,
             count(*) FILTER (WHERE lower(regexp_replace(Churn, '^\s+|\s+$', '', 'g')) = 'yes') AS churned
      FROM d GROUP BY ALL),
r AS (SELECT a.contract, a.tenure, a.churned, sum(b.n) AS at_risk
      FROM c a JOIN c b ON a.contract IS NOT DISTINCT FROM b.contract AND b.tenure >= a.tenure GROUP BY ALL)
SELECT a.contract, a.tenure, a.at_risk::BIGINT AS at_risk, a.churned::BIGINT AS churned,
       product(1 - b.churned / b.at_risk::DOUBLE) AS retained
FROM r a JOIN r b ON a.contract IS NOT DISTINCT FROM b.contract AND b.tenure <= a.tenure GROUP BY ALL
