-- Every state of every weekly row, built anew from all rows loaded by its date.
WITH sales AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto, CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso,
         CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso, CAST(loaded_at AS DATE) AS loaded, quantity, net_value
  FROM pos_transactions
  WHERE transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2023-01-01'
    AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL
),
states AS (SELECT DISTINCT pdv, produto, ano_iso, semana_iso, loaded AS valid_from FROM sales)
SELECT s.pdv, s.produto, s.ano_iso, s.semana_iso, s.valid_from,
       (SELECT min(n.valid_from) FROM states n WHERE n.pdv = s.pdv AND n.produto = s.produto AND n.ano_iso = s.ano_iso
          AND n.semana_iso = s.semana_iso AND n.valid_from > s.valid_from) AS valid_to,
       COALESCE(SUM(r.quantity), 0.0) AS quantidade, COALESCE(SUM(r.net_value), 0.0) AS faturamento
FROM states s JOIN sales r ON r.pdv = s.pdv AND r.produto = s.produto AND r.ano_iso = s.ano_iso
  AND r.semana_iso = s.semana_iso AND r.loaded <= s.valid_from
GROUP BY ALL
