-- with: rules routed local_time line_items activity
SELECT SHOPPING_ID, TRANSACTION_DATE, count(DISTINCT USER_ID) AS n_users
FROM activity GROUP BY SHOPPING_ID, TRANSACTION_DATE
