-- with: rules routed local_time line_items activity
SELECT userid AS USERID, siteseq AS SITESEQ, transaction_date AS TRANSACTION_DATE,
       transaction_time AS TRANSACTION_TIME, logtype AS LOGTYPE, productCode AS PRODUCTCODE,
       productName AS PRODUCTNAME
FROM resolved
