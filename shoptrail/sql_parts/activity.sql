-- Activity: identity fallback, catalogue match, bare login rows, cut ids, distinct rows.
resolved AS (
  SELECT coalesce(userid, maid) AS userid, siteseq, transaction_date, transaction_time, logtype,
         productCode, productName
  FROM line_items
),
catalog_text AS (
  SELECT CAST(SHOPPING_ID AS VARCHAR) AS SHOPPING_ID, INTG_ID, ITEM_CODE, ITEM_NAME, CAT1, CAT2, CAT3, CAT4,
         INTG_CAT1, INTG_CAT2, INTG_CAT3, INTG_CAT4
  FROM product_catalog
),
activity AS (
  SELECT DISTINCT * FROM (
    SELECT substring(r.userid, 1, 100) AS USER_ID, r.siteseq AS SHOPPING_ID,
           r.transaction_date AS TRANSACTION_DATE, r.transaction_time AS TRANSACTION_TIME, r.logtype AS LOG_TYPE,
           c.INTG_ID, c.ITEM_CODE, c.ITEM_NAME, c.CAT1, c.CAT2, c.CAT3, c.CAT4,
           c.INTG_CAT1, c.INTG_CAT2, c.INTG_CAT3, c.INTG_CAT4
    FROM resolved r JOIN catalog_text c ON r.siteseq = c.SHOPPING_ID AND r.productCode = c.ITEM_CODE
    UNION ALL
    SELECT substring(userid, 1, 100), siteseq, transaction_date, transaction_time, logtype,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM resolved WHERE logtype = 'login'
  )
)
