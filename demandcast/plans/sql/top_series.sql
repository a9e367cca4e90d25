-- The twenty series with the largest 2022 quantity.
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
t AS (SELECT pdv, produto, sum(quantidade) AS total FROM weekly GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, pdv, produto) AS INTEGER) AS rank, pdv, produto, total
FROM t ORDER BY total DESC, pdv, produto LIMIT 20
