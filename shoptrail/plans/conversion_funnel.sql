-- with: rules routed local_time line_items activity
SELECT g.SHOPPING_ID, g.INTG_CAT1, count(v) AS n_viewed, count(c) AS n_carted,
       count(CASE WHEN EXISTS (
         SELECT 1 FROM activity p WHERE p.LOG_TYPE = 'purchase' AND p.USER_ID = g.USER_ID AND p.ITEM_CODE = g.ITEM_CODE AND p.SHOPPING_ID = g.SHOPPING_ID
           AND p.INTG_CAT1 IS NOT DISTINCT FROM g.INTG_CAT1 AND p.TRANSACTION_DATE || ' ' || p.TRANSACTION_TIME >= c) THEN 1 END) AS n_bought
FROM (
  SELECT v.*, (
    SELECT min(k.TRANSACTION_DATE || ' ' || k.TRANSACTION_TIME) FROM activity k
    WHERE k.LOG_TYPE = 'cart' AND k.USER_ID = v.USER_ID AND k.ITEM_CODE = v.ITEM_CODE AND k.SHOPPING_ID = v.SHOPPING_ID
      AND k.INTG_CAT1 IS NOT DISTINCT FROM v.INTG_CAT1 AND k.TRANSACTION_DATE || ' ' || k.TRANSACTION_TIME >= v.v) AS c
  FROM (
    SELECT SHOPPING_ID, INTG_CAT1, USER_ID, ITEM_CODE, min(CASE WHEN LOG_TYPE = 'view' THEN TRANSACTION_DATE || ' ' || TRANSACTION_TIME END) AS v
    FROM activity WHERE USER_ID IS NOT NULL AND TRANSACTION_DATE IS NOT NULL AND ITEM_CODE IS NOT NULL
    GROUP BY SHOPPING_ID, INTG_CAT1, USER_ID, ITEM_CODE
  ) v
) g
GROUP BY g.SHOPPING_ID, g.INTG_CAT1
