-- Weekly sums of the transactions beside those of the stores' reports.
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
),
sold AS (
  SELECT internal_store_id AS pdv, internal_product_id AS produto, CAST(isoyear(transaction_date) AS INTEGER) AS ano_iso,
         CAST(weekofyear(transaction_date) AS INTEGER) AS semana_iso, COALESCE(SUM(quantity), 0.0) AS units_sold
  FROM kept GROUP BY ALL
),
reported AS (
  SELECT pdv, produto, ano_iso, semana_iso, COALESCE(SUM(quantidade), 0.0) AS units_reported
  FROM weekly_loads WHERE pdv IS NOT NULL AND produto IS NOT NULL GROUP BY ALL
)
SELECT pdv, produto, ano_iso, semana_iso, units_sold, units_reported,
       COALESCE(units_reported, 0) - COALESCE(units_sold, 0) AS difference
FROM sold FULL JOIN reported USING (pdv, produto, ano_iso, semana_iso)
