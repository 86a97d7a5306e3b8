WITH d AS (SELECT DISTINCT ON (request_id) request_id, received_at, event FROM request_payloads),
e AS (
  SELECT request_id, received_at,
         CASE WHEN coalesce(json_valid(event), false) THEN CASE WHEN json_type(event) = 'OBJECT' THEN event END END AS ev
  FROM d
), b AS (
  SELECT *,
    CASE WHEN ev IS NULL THEN NULL
         WHEN list_contains(json_keys(ev), 'body') THEN
           CASE WHEN json_type(ev, '$.body') = 'VARCHAR' THEN ev ->> '$.body' ELSE (ev -> '$.body')::VARCHAR END
         ELSE ev END AS body_text
  FROM e
), c AS (
  SELECT *,
    CASE WHEN coalesce(json_valid(body_text), false) THEN CASE WHEN json_type(body_text) = 'OBJECT' THEN body_text END END AS body
  FROM b
), h AS (
  SELECT *, ev IS NOT NULL AND (coalesce(ev ->> '$.httpMethod' = 'GET', false)
                                OR coalesce(body ->> '$.action' = 'health', false)) AS health
  FROM c
), k AS (
  SELECT *,
    CASE WHEN ev IS NULL OR body IS NULL THEN 'malformed'
         WHEN NOT list_contains(json_keys(body), 'features') AND NOT list_contains(json_keys(body), 'instances') THEN 'no_features' END AS ev_error,
    CASE WHEN list_contains(json_keys(body), 'features') THEN [body -> '$.features']
         WHEN list_contains(json_keys(body), 'instances') THEN
           CASE WHEN json_type(body, '$.instances') = 'ARRAY' THEN json_extract(body, '$.instances[*]') ELSE [body -> '$.instances'] END
    END AS vs
  FROM h WHERE NOT health
), v AS (
  SELECT request_id, received_at, i::INTEGER AS vector_index, vs[i + 1] AS vec
  FROM (SELECT *, unnest(range(len(vs))) AS i FROM k WHERE ev_error IS NULL)
), chk AS (
  SELECT *,
    coalesce(json_type(vec) = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(vec, '$[*]'), lambda x: json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))), true),
             false) AS numeric
  FROM v
)
SELECT request_id, received_at, vector_index,
  CASE WHEN numeric AND json_array_length(vec) = 19 THEN json_transform(vec, '["DOUBLE"]') END AS features,
  CASE WHEN NOT numeric THEN 'non_numeric' WHEN json_array_length(vec) <> 19 THEN 'bad_width' END AS error
FROM chk
UNION ALL
SELECT request_id, received_at, 0 AS vector_index, NULL::DOUBLE[] AS features, ev_error AS error FROM k WHERE ev_error IS NOT NULL
