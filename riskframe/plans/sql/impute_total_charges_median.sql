WITH parsed AS (
  SELECT customerID,
         CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(TotalCharges, ' ') AS DOUBLE) END AS v
  FROM subscribers
), med AS (SELECT quantile_cont(v, 0.5) AS m FROM parsed)
SELECT customerID, coalesce(v, m) AS total_charges, m AS median_used FROM parsed, med
