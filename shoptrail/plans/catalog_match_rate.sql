-- with: rules routed local_time line_items
SELECT siteseq, logtype, count(*) AS n_items, count(productCode) AS n_coded,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM product_catalog c
                   WHERE CAST(c.SHOPPING_ID AS VARCHAR) = li.siteseq AND c.ITEM_CODE = li.productCode)) AS n_matched,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM product_catalog c
                   WHERE CAST(c.SHOPPING_ID AS VARCHAR) = li.siteseq AND c.ITEM_CODE = li.productCode)) AS DOUBLE)
    / count(*) AS match_share
FROM line_items li GROUP BY siteseq, logtype
