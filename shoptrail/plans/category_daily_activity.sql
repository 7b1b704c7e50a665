-- with: rules routed local_time line_items activity
SELECT INTG_CAT1, TRANSACTION_DATE, count(*) AS n_rows, count(DISTINCT USER_ID) AS n_users,
       count(DISTINCT SHOPPING_ID) AS n_shops
FROM activity WHERE ITEM_CODE IS NOT NULL
GROUP BY INTG_CAT1, TRANSACTION_DATE
