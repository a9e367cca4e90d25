-- Mean of the last four observed weekly quantities of each series.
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
)
SELECT pdv, produto, (list_reduce(list_slice(xs, greatest(len(xs) - 3, 1), len(xs)), lambda a, b: a + b) / least(len(xs), 4)) AS q_hat FROM hist
