-- with: rules routed local_time line_items activity
SELECT USER_ID, SHOPPING_ID, ITEM_CODE, last_cart
FROM (
  SELECT USER_ID, SHOPPING_ID, ITEM_CODE, max(TRANSACTION_DATE || ' ' || TRANSACTION_TIME) AS last_cart
  FROM activity WHERE LOG_TYPE = 'cart' AND USER_ID IS NOT NULL AND TRANSACTION_DATE IS NOT NULL AND ITEM_CODE IS NOT NULL
  GROUP BY USER_ID, SHOPPING_ID, ITEM_CODE
) c
WHERE NOT EXISTS (
  SELECT 1 FROM activity p WHERE p.LOG_TYPE = 'purchase' AND p.USER_ID = c.USER_ID AND p.SHOPPING_ID = c.SHOPPING_ID
    AND p.ITEM_CODE = c.ITEM_CODE AND p.TRANSACTION_DATE || ' ' || p.TRANSACTION_TIME >= c.last_cart)
