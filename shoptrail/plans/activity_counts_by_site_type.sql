-- with: rules routed local_time line_items activity
SELECT SHOPPING_ID, LOG_TYPE, count(*) AS n_rows, count(DISTINCT USER_ID) AS n_users
FROM activity GROUP BY SHOPPING_ID, LOG_TYPE
