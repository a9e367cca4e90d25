-- The EWMA forecast as read back from its delivery text.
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
lv AS (SELECT pdv, produto, list_reduce(xs, lambda l, x: CASE WHEN l = x THEN l ELSE CAST(0.5 AS DOUBLE) * l + CAST(0.5 AS DOUBLE) * x END) AS q_hat FROM hist)
SELECT CAST(s.semana AS INTEGER) AS semana, pdv, produto,
       greatest(CAST(round_even(q_hat, 0) AS BIGINT), 0) AS quantidade
FROM lv CROSS JOIN (SELECT unnest(range(1, 5)) AS semana) s
