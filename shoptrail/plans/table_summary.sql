SELECT CAST(12 AS INTEGER) AS n_columns, count(*) AS n_rows, avg(SHOPPING_ID) AS mean_shopping_id
FROM product_catalog
