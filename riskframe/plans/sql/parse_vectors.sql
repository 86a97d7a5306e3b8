WITH t AS (
  SELECT upload_id, line_no, regexp_replace(line_text, '^\s+|\s+$', '', 'g') AS t FROM vector_uploads
), p AS (
  SELECT upload_id, line_no, t,
    CASE
      WHEN t = '' THEN NULL
      WHEN starts_with(t, '[') THEN
        CASE WHEN regexp_full_match(t, '\[\s*(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?(\s*,\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)*)?\s*\]')
             THEN json_transform(t, '["DOUBLE"]') END
      ELSE (SELECT CASE WHEN coalesce(list_bool_and(list_transform(tok, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), true)
                        THEN list_transform(tok, lambda x: x::DOUBLE) END
            FROM (SELECT list_filter(list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS tok))
    END AS v
  FROM t
)
SELECT upload_id, line_no,
  CASE WHEN v IS NOT NULL AND len(v) > 0 THEN v END AS "values",
  CASE WHEN v IS NOT NULL AND len(v) > 0 THEN len(v) END::INTEGER AS n_values,
  CASE WHEN t = '' THEN 'blank' WHEN v IS NULL OR len(v) = 0 THEN 'invalid' WHEN len(v) = 19 THEN 'ok' ELSE 'bad_width' END AS status
FROM p
