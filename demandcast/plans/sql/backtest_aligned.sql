-- Every actual of each fold's test window paired with each model's rounded forecast.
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
axis AS (
  SELECT ano_iso, semana_iso, CAST(row_number() OVER (ORDER BY ano_iso, semana_iso) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT ano_iso, semana_iso FROM weekly)
),
params AS (
  SELECT n, greatest(n - 5, 16) AS last, least(6, greatest(n - 5, 16) - 16 + 1) AS k
  FROM (SELECT CAST(count(*) AS INTEGER) AS n FROM axis)
),
folds AS (
  SELECT CAST(i + 1 AS INTEGER) AS fold,
         CAST(CASE WHEN k = 1 THEN 16 WHEN i = k - 1 THEN last
                   ELSE floor(i * ((last - 16) / (k - 1)) + 16) END AS INTEGER) AS origin, n
  FROM (SELECT n, last, k, unnest(range(k)) AS i FROM params)
),
indexed AS (SELECT w.*, a.idx FROM weekly w JOIN axis a USING (ano_iso, semana_iso)),
train AS (
  SELECT fold, pdv, produto, list(quantidade ORDER BY idx) AS xs
  FROM folds JOIN indexed ON idx <= origin GROUP BY fold, pdv, produto
),
fc AS (
  SELECT fold, 'naive4' AS model, pdv, produto, greatest(CAST(round_even((list_reduce(list_slice(xs, greatest(len(xs) - 3, 1), len(xs)), lambda a, b: a + b) / least(len(xs), 4)), 0) AS BIGINT), 0) AS yhat FROM train
  UNION ALL
  SELECT fold, 'ewma_a0.5', pdv, produto, greatest(CAST(round_even(list_reduce(xs, lambda l, x: CASE WHEN l = x THEN l ELSE CAST(0.5 AS DOUBLE) * l + CAST(0.5 AS DOUBLE) * x END), 0) AS BIGINT), 0) FROM train
),
actuals AS (
  SELECT fold, CAST(idx - origin AS INTEGER) AS semana, pdv, produto, quantidade AS y
  FROM folds JOIN indexed ON idx > origin AND idx <= origin + 4
),
pairs AS (
  SELECT a.fold, m.model, a.semana, a.pdv, a.produto, a.y, COALESCE(fc.yhat, 0) AS yhat
  FROM actuals a CROSS JOIN (VALUES ('naive4'), ('ewma_a0.5')) m(model)
  LEFT JOIN fc ON fc.fold = a.fold AND fc.model = m.model AND fc.pdv = a.pdv AND fc.produto = a.produto
)
SELECT * FROM pairs
