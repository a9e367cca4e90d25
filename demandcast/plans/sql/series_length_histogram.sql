-- Number of series per number of observed weeks.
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
)
SELECT n_weeks, count(*) AS n_series FROM (SELECT pdv, produto, count(*) AS n_weeks FROM weekly GROUP BY ALL) GROUP BY n_weeks
