-- The product dimension with its default columns, rows unchanged.
SELECT internal_product_id, category, description, attr1, attr2, attr3, attr4 FROM product_dim
