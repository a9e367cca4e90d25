-- Kind of every listed '.parquet' file by its column names, first matching signature.
SELECT path,
       CASE
         WHEN list_has_all("columns", ['transaction_date', 'internal_store_id', 'internal_product_id', 'quantity']) THEN 'transacoes'
         WHEN list_has_all("columns", ['pdv', 'zipcode']) OR list_has_all("columns", ['pdv', 'categoria_pdv']) THEN 'dim_pdv'
         WHEN list_has_all("columns", ['internal_product_id', 'category']) OR list_has_all("columns", ['product', 'categoria']) THEN 'dim_produto'
         ELSE 'desconhecido'
       END AS kind
FROM file_manifest
WHERE ends_with(path, '.parquet')
