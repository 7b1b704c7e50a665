-- with: rules routed local_time line_items activity
SELECT INTG_ID, list_sort(list_distinct(list(SHOPPING_ID))) AS shops,
       count(DISTINCT SHOPPING_ID) AS n_shops, count(DISTINCT USER_ID) AS n_buyers
FROM activity WHERE LOG_TYPE = 'purchase' AND INTG_ID IS NOT NULL
GROUP BY INTG_ID HAVING count(DISTINCT SHOPPING_ID) > 1
