WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
e AS (SELECT model_version, CASE WHEN outcome = 'Yes' THEN 1 ELSE 0 END AS y, predicted_churn AS p
      FROM d WHERE outcome IS NOT NULL AND predicted_churn IS NOT NULL),
c AS (SELECT model_version,
       count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn, count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
       count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp
      FROM e GROUP BY model_version),
m AS (SELECT model_version, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
        CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc
      FROM c)
SELECT model_version, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT model_version, '1', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT model_version, 'accuracy', acc, acc, acc, n::BIGINT FROM m
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM m
UNION ALL SELECT model_version, 'weighted avg',
  CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n::BIGINT FROM m
