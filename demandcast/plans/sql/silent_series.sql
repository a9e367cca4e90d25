-- Sale days of a store-product series with no sale in the 28 days after them, once that long ago.
WITH today AS (SELECT max(transaction_date) AS today FROM pos_transactions),
days AS (
  SELECT DISTINCT internal_store_id AS pdv, internal_product_id AS produto, transaction_date AS last_sale
  FROM pos_transactions
  WHERE internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0
),
next AS (
  SELECT *, lead(last_sale) OVER (PARTITION BY pdv, produto ORDER BY last_sale) AS resumed_on FROM days
)
SELECT pdv, produto, last_sale, CAST(last_sale + INTERVAL 28 DAY AS DATE) AS alert_date, resumed_on
FROM next, today
WHERE last_sale + INTERVAL 28 DAY <= today AND (resumed_on IS NULL OR resumed_on > last_sale + INTERVAL 28 DAY)
