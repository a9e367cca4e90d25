-- Stores on two or more dimension rows and their number of distinct versions.
WITH v AS (SELECT pdv, premise, categoria_pdv, zipcode, count(*) AS n FROM pdv_dim GROUP BY ALL)
SELECT pdv, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM v GROUP BY pdv HAVING sum(n) >= 2
