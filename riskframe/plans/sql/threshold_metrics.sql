WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
e AS (SELECT model_version, CASE WHEN outcome = 'Yes' THEN 1 ELSE 0 END AS y, predicted_churn AS p
      FROM d WHERE outcome IS NOT NULL AND predicted_churn IS NOT NULL),
c AS (SELECT model_version,
       count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
       count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
      FROM e GROUP BY model_version)
SELECT model_version,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END::DOUBLE AS accuracy,
       ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END::DOUBLE AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END::DOUBLE AS f1
FROM c
