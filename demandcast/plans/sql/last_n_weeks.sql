-- The latest four observed weekly rows of each series.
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
ranked AS (
  SELECT pdv, produto, ano_iso, semana_iso, quantidade,
         CAST(row_number() OVER (PARTITION BY pdv, produto ORDER BY ano_iso DESC, semana_iso DESC) AS INTEGER) AS recency
  FROM weekly
)
SELECT * FROM ranked WHERE recency <= 4
