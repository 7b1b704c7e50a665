-- with: rules routed local_time line_items activity
SELECT SHOPPING_ID, CAST(rnk AS INTEGER) AS rank, ITEM_CODE, n_buyers
FROM (
  SELECT SHOPPING_ID, ITEM_CODE, n_buyers,
         row_number() OVER (PARTITION BY SHOPPING_ID ORDER BY n_buyers DESC, ITEM_CODE COLLATE "C" ASC) AS rnk
  FROM (
    SELECT SHOPPING_ID, ITEM_CODE, count(DISTINCT USER_ID) AS n_buyers
    FROM activity WHERE LOG_TYPE = 'purchase' AND ITEM_CODE IS NOT NULL
    GROUP BY SHOPPING_ID, ITEM_CODE
  )
)
WHERE rnk <= 10
