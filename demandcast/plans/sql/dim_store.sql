-- The store dimension with its default columns, rows unchanged.
SELECT pdv, premise, categoria_pdv, zipcode FROM pdv_dim
