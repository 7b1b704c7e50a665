-- with: rules routed local_time line_items activity
SELECT USER_ID, SHOPPING_ID, strftime(min(seen), '%Y-%m-%d %H:%M:%S') AS session_start,
       strftime(max(seen), '%Y-%m-%d %H:%M:%S') AS session_end, count(*) AS n_events
FROM (
  SELECT *, sum(begins) OVER (PARTITION BY USER_ID, SHOPPING_ID ORDER BY seen) AS session
  FROM (
    SELECT *, CASE WHEN seen - lag(seen) OVER (PARTITION BY USER_ID, SHOPPING_ID ORDER BY seen) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM (
      SELECT DISTINCT USER_ID, SHOPPING_ID, LOG_TYPE, CAST(TRANSACTION_DATE || ' ' || TRANSACTION_TIME AS TIMESTAMP) AS seen
      FROM activity WHERE USER_ID IS NOT NULL AND TRANSACTION_DATE IS NOT NULL
    )
  )
)
GROUP BY USER_ID, SHOPPING_ID, session
