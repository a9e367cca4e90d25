-- Selling stores and products missing from their dimensions, with their transaction rows.
SELECT 'store' AS kind, internal_store_id AS id, count(*) AS n_rows
FROM pos_transactions
WHERE internal_store_id IS NOT NULL AND internal_store_id NOT IN (SELECT pdv FROM pdv_dim)
GROUP BY internal_store_id
UNION ALL
SELECT 'product', internal_product_id, count(*)
FROM pos_transactions
WHERE internal_product_id IS NOT NULL AND internal_product_id NOT IN (SELECT internal_product_id FROM product_dim)
GROUP BY internal_product_id
