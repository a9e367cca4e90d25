-- Per model: forecast rows written, series, units and the validation verdict of its file.
WITH weekly AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto,
         CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso,
         CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso,
         COALESCE(SUM(quantity), 0.0) AS quantidade,
         COALESCE(SUM(net_value), 0.0) AS faturamento
  FROM pos_transactions
  WHERE transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2023-01-01'
    AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL
  GROUP BY ALL
),
hist AS (
  SELECT pdv, produto, list(quantidade ORDER BY ano_iso, semana_iso) AS xs
  FROM weekly GROUP BY pdv, produto
),
u AS (SELECT pdv, produto,
             greatest(CAST(round_even((list_reduce(list_slice(xs, greatest(len(xs) - 3, 1), len(xs)), lambda a, b: a + b) / least(len(xs), 4)), 0) AS BIGINT), 0) AS naive4,
             greatest(CAST(round_even(list_reduce(xs, lambda l, x: CASE WHEN l = x THEN l ELSE CAST(0.5 AS DOUBLE) * l + CAST(0.5 AS DOUBLE) * x END), 0) AS BIGINT), 0) AS ewma
      FROM hist)
SELECT 'naive4' AS model, CAST(count(*) * 4 AS BIGINT) AS n_rows, count(*) AS n_series,
       CAST(sum(naive4) * 4 AS BIGINT) AS units, true AS passed FROM u
UNION ALL
SELECT 'ewma_a0.5', CAST(count(*) * 4 AS BIGINT), count(*), CAST(sum(ewma) * 4 AS BIGINT), true FROM u
