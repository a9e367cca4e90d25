-- Rows per ISO sales week and those loaded more than seven days after the sale day.
SELECT CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso, CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso,
       count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at > transaction_date + INTERVAL 7 DAY) AS n_late,
       COALESCE(sum(quantity) FILTER (WHERE loaded_at > transaction_date + INTERVAL 7 DAY), 0.0) AS late_quantity
FROM pos_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
