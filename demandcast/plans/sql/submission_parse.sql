-- Every data line parsed by its file's own header, with a corrupt flag.
WITH lines AS (SELECT submission_id, line_no, line FROM submission_lines),
h AS (
  SELECT submission_id, string_split(line, ';') AS hf FROM lines WHERE line_no = 0
),
hp AS (
  SELECT submission_id, len(hf) AS n_header,
         len(list_filter(hf, lambda x: x = 'semana')) = 1 AND len(list_filter(hf, lambda x: x = 'pdv')) = 1
         AND len(list_filter(hf, lambda x: x = 'produto')) = 1 AND len(list_filter(hf, lambda x: x = 'quantidade')) = 1 AS usable,
         list_position(hf, 'semana') AS ps, list_position(hf, 'pdv') AS pp,
         list_position(hf, 'produto') AS pr, list_position(hf, 'quantidade') AS pq
  FROM h
),
d AS (
  SELECT l.submission_id, l.line_no, string_split(l.line, ';') AS f, hp.*
  FROM lines l LEFT JOIN hp USING (submission_id) WHERE l.line_no >= 1
),
b AS (
  SELECT submission_id, line_no, f, coalesce(usable, false) AS usable, n_header,
         regexp_replace(f[ps], '^\s+|\s+$', '', 'g') AS s, regexp_replace(f[pp], '^\s+|\s+$', '', 'g') AS dp,
         regexp_replace(f[pr], '^\s+|\s+$', '', 'g') AS r, regexp_replace(f[pq], '^\s+|\s+$', '', 'g') AS q
  FROM d
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(s, '\.0*$', '') AS BIGINT) END AS vs,
    CASE WHEN regexp_full_match(dp, '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(dp, '\.0*$', '') AS BIGINT) END AS vp,
    CASE WHEN regexp_full_match(r, '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(r, '\.0*$', '') AS BIGINT) END AS vr,
    CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(q, '\.0*$', '') AS BIGINT) END AS vq
  FROM b
)
SELECT submission_id, line_no,
       CASE WHEN usable THEN vs END AS semana, CASE WHEN usable THEN vp END AS pdv,
       CASE WHEN usable THEN vr END AS produto, CASE WHEN usable THEN vq END AS quantidade,
       NOT usable OR len(f) <> n_header
         OR (s IS NOT NULL AND s <> '' AND vs IS NULL) OR (dp IS NOT NULL AND dp <> '' AND vp IS NULL)
         OR (r IS NOT NULL AND r <> '' AND vr IS NULL) OR (q IS NOT NULL AND q <> '' AND vq IS NULL) AS corrupt
FROM v
