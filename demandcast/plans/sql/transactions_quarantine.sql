-- Rows of both feeds without a usable date, store or product, with the first reason that applies.
WITH feeds AS (
  SELECT CAST(transaction_date AS VARCHAR) AS raw_date, transaction_date AS d, internal_store_id, internal_product_id,
         quantity, net_value, distributor_id, gross_value, loaded_at, NULL AS channel, 'pos' AS source
  FROM pos_transactions
  UNION ALL
  SELECT transaction_date,
         CASE WHEN regexp_full_match(trim(transaction_date, E' \t\n\r\x0b\x0c'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
              THEN try_cast(substr(trim(transaction_date, E' \t\n\r\x0b\x0c'), 1, 10) AS DATE) END,
         internal_store_id, internal_product_id, quantity, net_value, NULL, NULL, NULL, channel, 'text'
  FROM txn_text_feed
),
r AS (
  SELECT *, CASE WHEN raw_date IS NULL OR trim(raw_date, E' \t\n\r\x0b\x0c') = '' THEN 'missing_date'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN internal_store_id IS NULL THEN 'null_store'
                 WHEN internal_product_id IS NULL THEN 'null_product' END AS reason
  FROM feeds
)
SELECT raw_date, internal_store_id, internal_product_id, quantity, net_value, distributor_id, gross_value, loaded_at, channel,
       source, reason
FROM r WHERE reason IS NOT NULL
