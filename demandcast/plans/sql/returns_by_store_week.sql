-- Returned units per store and ISO week of 2022.
SELECT internal_store_id AS pdv, CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso,
       CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso,
       count(*) AS n_returns, sum(-quantity) AS returned_units
FROM pos_transactions
WHERE transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2023-01-01'
  AND internal_store_id IS NOT NULL AND quantity < 0
GROUP BY 1, 2, 3
