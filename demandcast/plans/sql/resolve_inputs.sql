-- Every recognised file with its kind and the sorted transaction columns it lacks.
WITH c AS (
  SELECT path, "columns" AS cols,
         CASE
           WHEN list_has_all("columns", ['transaction_date', 'internal_store_id', 'internal_product_id', 'quantity']) THEN 'transacoes'
           WHEN list_has_all("columns", ['pdv', 'zipcode']) OR list_has_all("columns", ['pdv', 'categoria_pdv']) THEN 'dim_pdv'
           WHEN list_has_all("columns", ['internal_product_id', 'category']) OR list_has_all("columns", ['product', 'categoria']) THEN 'dim_produto'
           ELSE 'desconhecido'
         END AS kind
  FROM file_manifest WHERE ends_with(path, '.parquet')
),
m AS (
  SELECT path, kind,
         CASE WHEN kind = 'transacoes'
              THEN list_sort(list_filter(['transaction_date', 'internal_store_id', 'internal_product_id', 'quantity', 'net_value'],
                                         lambda x: NOT list_contains(coalesce(cols, []::VARCHAR[]), x)))
              ELSE []::VARCHAR[] END AS missing
  FROM c WHERE kind <> 'desconhecido'
)
SELECT path, kind, missing, len(missing) = 0 AS usable FROM m
