-- Transactions dated in calendar year 2022, five columns, repeats kept.
SELECT transaction_date, internal_store_id, internal_product_id, quantity, net_value
FROM pos_transactions
WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
