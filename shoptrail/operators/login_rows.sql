-- with: rules routed local_time line_items activity
SELECT userid AS USER_ID, siteseq AS SHOPPING_ID, transaction_date AS TRANSACTION_DATE,
       transaction_time AS TRANSACTION_TIME, logtype AS LOG_TYPE,
       CAST(NULL AS VARCHAR) AS INTG_ID, CAST(NULL AS VARCHAR) AS ITEM_CODE, CAST(NULL AS VARCHAR) AS ITEM_NAME,
       CAST(NULL AS VARCHAR) AS CAT1, CAST(NULL AS VARCHAR) AS CAT2, CAST(NULL AS VARCHAR) AS CAT3,
       CAST(NULL AS VARCHAR) AS CAT4, CAST(NULL AS VARCHAR) AS INTG_CAT1, CAST(NULL AS VARCHAR) AS INTG_CAT2,
       CAST(NULL AS VARCHAR) AS INTG_CAT3, CAST(NULL AS VARCHAR) AS INTG_CAT4
FROM resolved WHERE logtype = 'login'
