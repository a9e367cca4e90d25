-- Both models, fitted on the weeks before the four horizon weeks, scored against these weeks' sales.
WITH weekly AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto,
         CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso,
         CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso,
         COALESCE(SUM(quantity), 0.0) AS quantidade,
         COALESCE(SUM(net_value), 0.0) AS faturamento
  FROM pos_transactions
  WHERE transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2022-12-26'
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
      FROM hist),
fc AS (
  SELECT 'naive4' AS model, pdv, produto, naive4 AS q FROM u
  UNION ALL
  SELECT 'ewma_a0.5', pdv, produto, ewma FROM u
),
act AS (
  SELECT CASE isoyear(transaction_date) * 100 + weekofyear(transaction_date)
           WHEN 202252 THEN 1 WHEN 202301 THEN 2 WHEN 202302 THEN 3 WHEN 202303 THEN 4 END AS semana,
         internal_store_id AS pdv, internal_product_id AS produto, COALESCE(sum(quantity), 0.0) AS y
  FROM pos_transactions
  WHERE transaction_date BETWEEN DATE '2022-12-26' AND DATE '2023-01-22'
    AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL
  GROUP BY ALL
),
pairs AS (
  SELECT m.model, a.y, CAST(COALESCE(fc.q, 0) AS DOUBLE) AS f
  FROM act a CROSS JOIN (VALUES ('naive4'), ('ewma_a0.5')) m(model)
  LEFT JOIN fc ON fc.model = m.model AND fc.pdv = a.pdv AND fc.produto = a.produto
)
SELECT model, sum(abs(y - f)) / (sum(abs(y)) + 1e-8) AS wmape,
       avg(CASE WHEN y > 0 THEN abs((f - y) / (y + 1e-8)) END) AS mape,
       avg(abs(y - f)) AS mae, sqrt(avg((y - f) * (y - f))) AS rmse, count(*) AS n_rows
FROM pairs GROUP BY model
