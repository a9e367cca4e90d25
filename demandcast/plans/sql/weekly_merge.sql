-- Weekly reports of every load summed per store, product and ISO week.
WITH weekly AS (
  SELECT pdv, produto, ano_iso, semana_iso,
         COALESCE(SUM(quantidade), 0.0) AS quantidade, COALESCE(SUM(faturamento), 0.0) AS faturamento
  FROM weekly_loads WHERE pdv IS NOT NULL AND produto IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM weekly
