-- Training rows of every fold: weekly rows up to and including the origin week.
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
)
SELECT fold, w.pdv, w.produto, w.ano_iso, w.semana_iso, w.quantidade
FROM folds JOIN axis a ON a.idx <= origin JOIN weekly w USING (ano_iso, semana_iso)
