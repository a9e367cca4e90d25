-- Average net price per unit of each product and ISO week.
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
p AS (SELECT produto, ano_iso, semana_iso, sum(quantidade) AS quantidade, sum(faturamento) AS faturamento FROM weekly GROUP BY ALL)
SELECT *, CASE WHEN quantidade > 0 THEN faturamento / quantidade END AS unit_price FROM p
