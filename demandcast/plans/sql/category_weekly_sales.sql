-- Weekly sales per product category (null when unknown).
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
cat AS (SELECT DISTINCT internal_product_id AS produto, category FROM product_dim)
SELECT cat.category, ano_iso, semana_iso, sum(quantidade) AS quantidade, sum(faturamento) AS faturamento,
       count(*) AS n_series
FROM weekly LEFT JOIN cat USING (produto) GROUP BY cat.category, ano_iso, semana_iso
