-- Counts of each kind of dirt in the transaction feed.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS n_null_date,
       count(*) FILTER (WHERE internal_store_id IS NULL) AS n_null_store,
       count(*) FILTER (WHERE internal_product_id IS NULL) AS n_null_product,
       count(*) FILTER (WHERE quantity IS NULL) AS n_null_quantity,
       count(*) FILTER (WHERE transaction_date IS NOT NULL
                          AND NOT (transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2023-01-01')) AS n_outside_year,
       count(*) FILTER (WHERE quantity < 0) AS n_negative,
       count(*) FILTER (WHERE quantity = 0) AS n_zero,
       count(*) FILTER (WHERE quantity <> floor(quantity)) AS n_fractional,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_transactions)) AS n_repeated
FROM pos_transactions
