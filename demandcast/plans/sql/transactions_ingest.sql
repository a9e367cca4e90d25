-- Kept rows of both transaction feeds: a usable date and non-null store and product.
WITH feeds AS (
  SELECT transaction_date, internal_store_id, internal_product_id, quantity, net_value, 'pos' AS source
  FROM pos_transactions
  UNION ALL
  SELECT CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^\s+|\s+$', '', 'g'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
              THEN try_cast(substr(regexp_replace(transaction_date, '^\s+|\s+$', '', 'g'), 1, 10) AS DATE) END,
         internal_store_id, internal_product_id, quantity, net_value, 'text'
  FROM txn_text_feed
),
kept AS (
  SELECT * FROM feeds
  WHERE transaction_date IS NOT NULL AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL
)
SELECT * FROM kept
