-- Every weekly row of 2022 with what was known before it: lags, their mean, the EWMA level and the gap.
WITH weekly AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto,
         CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso,
         CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso,
         COALESCE(SUM(quantity), 0.0) AS quantidade
  FROM pos_transactions
  WHERE transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2023-01-01'
    AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL
  GROUP BY ALL
),
indexed AS (SELECT *, dense_rank() OVER (ORDER BY ano_iso, semana_iso) AS idx FROM weekly),
lagged AS (
  SELECT *, lag(quantidade, 1) OVER s AS lag1, lag(quantidade, 2) OVER s AS lag2, lag(quantidade, 3) OVER s AS lag3,
         lag(quantidade, 4) OVER s AS lag4,
         avg(quantidade) OVER (PARTITION BY pdv, produto ORDER BY idx ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS naive4,
         list(quantidade) OVER (PARTITION BY pdv, produto ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS xs,
         idx - lag(idx) OVER s AS gap, row_number() OVER s - 1 AS n_before
  FROM indexed WINDOW s AS (PARTITION BY pdv, produto ORDER BY idx)
)
SELECT pdv, produto, ano_iso, semana_iso, quantidade, lag1, lag2, lag3, lag4, naive4,
       CASE WHEN n_before > 0 THEN list_reduce(xs, lambda l, x: CAST(0.5 AS DOUBLE) * l + CAST(0.5 AS DOUBLE) * x) END AS ewma,
       CAST(gap AS INTEGER) AS gap, n_before
FROM lagged
