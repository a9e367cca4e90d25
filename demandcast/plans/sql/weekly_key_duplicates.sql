-- Store-product-week keys repeated within one load.
SELECT load_id, pdv, produto, ano_iso, semana_iso, count(*) AS copies
FROM weekly_loads WHERE pdv IS NOT NULL AND produto IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
