-- The data lines of every submission that passes all checks, as integers.
WITH lines AS (SELECT submission_id, line_no, line FROM submission_lines),
hdr AS (
  SELECT submission_id, coalesce(bool_or(line_no = 0 AND line = 'semana;pdv;produto;quantidade'), false) AS ok
  FROM lines GROUP BY submission_id
),
d AS (
  SELECT submission_id, line_no, string_split(line, ';') AS f,
         list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS t
  FROM lines WHERE line_no >= 1
),
p AS (
  SELECT submission_id, line_no,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(t[1], '\.0*$', '') AS BIGINT) END AS semana,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(t[2], '\.0*$', '') AS BIGINT) END AS pdv,
         CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(t[3], '\.0*$', '') AS BIGINT) END AS produto,
         CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+(\.0*)?') THEN try_cast(regexp_replace(t[4], '\.0*$', '') AS BIGINT) END AS quantidade,
         len(f) <> 4 OR list_bool_or(list_transform(t, lambda x: x <> '' AND NOT coalesce(
             regexp_full_match(x, '[+-]?[0-9]+(\.0*)?') AND try_cast(regexp_replace(x, '\.0*$', '') AS BIGINT) IS NOT NULL, false))) AS bad_int,
         list_bool_or(list_transform(t, lambda x: x = '')) AS has_empty
  FROM d
),
c AS (
  SELECT submission_id, count(*) AS n_rows,
         count(*) FILTER (WHERE bad_int) AS integers,
         count(*) FILTER (WHERE has_empty) AS nulls,
         count(*) FILTER (WHERE semana IS NOT NULL AND (semana < 1 OR semana > 4)) AS step_range,
         count(*) FILTER (WHERE quantidade < 0) AS sign,
         min(semana) AS min_semana, max(semana) AS max_semana,
         count(DISTINCT pdv) AS n_pdv, count(DISTINCT produto) AS n_produto
  FROM p GROUP BY submission_id
),
dk AS (
  SELECT submission_id, sum(n - 1) AS dup FROM (
    SELECT submission_id, semana, pdv, produto, count(*) AS n FROM p
    WHERE semana IS NOT NULL AND pdv IS NOT NULL AND produto IS NOT NULL GROUP BY ALL)
  GROUP BY submission_id
),
fig AS (
  SELECT h.submission_id, h.ok, coalesce(c.n_rows, 0) AS n_rows,
         CASE WHEN h.ok THEN coalesce(c.integers, 0) END AS integers,
         CASE WHEN h.ok THEN coalesce(c.nulls, 0) END AS nulls,
         CASE WHEN h.ok THEN coalesce(c.step_range, 0) END AS step_range,
         CASE WHEN h.ok THEN coalesce(c.sign, 0) END AS sign,
         CASE WHEN h.ok THEN CAST(coalesce(dk.dup, 0) AS BIGINT) END AS duplicate_keys,
         c.min_semana, c.max_semana, coalesce(c.n_pdv, 0) AS n_pdv, coalesce(c.n_produto, 0) AS n_produto
  FROM hdr h LEFT JOIN c USING (submission_id) LEFT JOIN dk USING (submission_id)
),
verdict AS (
  SELECT submission_id,
         list_filter([CASE WHEN NOT ok THEN 'header' END,
                      CASE WHEN integers > 0 THEN 'integers' END,
                      CASE WHEN nulls > 0 THEN 'nulls' END,
                      CASE WHEN step_range > 0 THEN 'step_range' END,
                      CASE WHEN sign > 0 THEN 'sign' END,
                      CASE WHEN duplicate_keys > 0 THEN 'duplicate_keys' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM fig
)
SELECT submission_id, CAST(semana AS INTEGER) AS semana, pdv, produto, quantidade
FROM p JOIN verdict USING (submission_id) WHERE len(failed_checks) = 0
