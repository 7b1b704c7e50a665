-- with: rules routed local_time line_items_json
SELECT maid, siteseq, userid, transaction_date, transaction_time, logtype, productCode, productName FROM line_items
