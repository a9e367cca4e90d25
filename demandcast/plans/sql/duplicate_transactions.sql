-- Transaction rows occurring more than once, with their copies.
SELECT transaction_date, internal_store_id, internal_product_id, distributor_id, quantity, gross_value,
       net_value, loaded_at, count(*) AS copies
FROM pos_transactions GROUP BY ALL HAVING count(*) >= 2
