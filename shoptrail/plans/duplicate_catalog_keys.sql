SELECT SHOPPING_ID, ITEM_CODE, count(*) AS n_rows, count(DISTINCT ITEM_NAME) AS n_names
FROM product_catalog GROUP BY SHOPPING_ID, ITEM_CODE HAVING count(*) >= 2
