-- with: rules routed local_time line_items activity
SELECT * FROM activity WHERE LOG_TYPE = 'login' AND ITEM_CODE IS NOT NULL
