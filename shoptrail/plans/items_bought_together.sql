-- with: rules routed local_time line_items activity
, bought AS (
  SELECT DISTINCT SHOPPING_ID, USER_ID, TRANSACTION_DATE AS d, TRANSACTION_TIME AS t, ITEM_CODE AS item
  FROM activity WHERE LOG_TYPE = 'purchase' AND USER_ID IS NOT NULL AND TRANSACTION_DATE IS NOT NULL AND ITEM_CODE IS NOT NULL
),
n_items AS (SELECT SHOPPING_ID, item, count(*) AS n FROM bought GROUP BY ALL),
n_shop AS (SELECT SHOPPING_ID, count(DISTINCT (USER_ID, d, t)) AS n FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.SHOPPING_ID, a.item AS item_a, b.item AS item_b, count(*) AS n_orders
  FROM bought a JOIN bought b USING (SHOPPING_ID, USER_ID, d, t) WHERE a.item COLLATE "C" < b.item COLLATE "C" GROUP BY ALL
)
SELECT p.SHOPPING_ID, item_a, item_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
       n_orders::DOUBLE * s.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN n_items a ON a.SHOPPING_ID = p.SHOPPING_ID AND a.item = item_a
JOIN n_items b ON b.SHOPPING_ID = p.SHOPPING_ID AND b.item = item_b JOIN n_shop s ON s.SHOPPING_ID = p.SHOPPING_ID
