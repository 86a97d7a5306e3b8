WITH d AS (SELECT DISTINCT ON (log_id) * FROM prediction_logs),
e AS (SELECT model_version, churn_probability AS s, predicted_churn AS p, CASE WHEN outcome = 'Yes' THEN 1 ELSE 0 END AS y
      FROM d WHERE outcome IS NOT NULL),
c AS (SELECT model_version, count(s) AS dataset_size,
       count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
       count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
      FROM e GROUP BY model_version HAVING count(s) > 0),
g AS (SELECT model_version, s, sum(y) AS pos, sum(1 - y) AS neg FROM e WHERE s IS NOT NULL GROUP BY model_version, s),
r AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg
      FROM g WINDOW w AS (PARTITION BY model_version ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model_version, sum(pos) AS np, sum(neg) AS nn,
        sum(neg * (cum_pos - pos / 2.0)) AS auc_num, sum(pos * cum_pos / (cum_pos + cum_neg)) AS ap_num
      FROM r GROUP BY model_version),
m AS (SELECT c.*,
        CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
        ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END)) / 2 AS balanced_accuracy,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
        CASE WHEN k.np > 0 AND k.nn > 0 THEN k.auc_num / (k.np * k.nn) END AS roc_auc,
        CASE WHEN k.np > 0 THEN k.ap_num / k.np END AS average_precision
      FROM c LEFT JOIN k USING (model_version))
SELECT model_version, dataset_size::BIGINT AS dataset_size, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
  round(CAST(CAST(accuracy::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS accuracy,
  round(CAST(CAST(balanced_accuracy::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS balanced_accuracy,
  round(CAST(CAST(precision::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS precision,
  round(CAST(CAST(recall::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS recall,
  round(CAST(CAST(f1::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS f1,
  round(CAST(CAST(roc_auc::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS roc_auc,
  round(CAST(CAST(average_precision::DOUBLE AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS average_precision
FROM m
