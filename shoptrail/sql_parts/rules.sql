-- Routing rules: the fixed dialect keys joined to the configured shop lists.
dialect(family, logtype, code_key, name_key, code_from_url) AS (
  VALUES
    ('default', 'login', 'productCode', 'productName', false),
    ('default', 'purchase', 'productCode', 'productName', false),
    ('default', 'cart', 'productCode', 'productName', false),
    ('default', 'view', 'rb:itemId', 'rb:itemName', false),
    ('type1', 'login', 'goodsCode', 'goodsName', false),
    ('type1', 'purchase', 'goodsCode', 'goodsName', false),
    ('type1', 'cart', 'goodsCode', 'name', false),
    ('type1', 'view', 'tas:productCode', 'og:title', false),
    ('type2', 'login', 'productCode', 'productName', false),
    ('type2', 'purchase', 'productCode', 'productName', false),
    ('type2', 'cart', 'productCode', 'productName', false),
    ('type2', 'view', 'og:url', 'og:title', true),
    ('type3', 'login', 'productCode', 'productName', false),
    ('type3', 'purchase', 'productCode', 'productName', false),
    ('type3', 'cart', 'productCode', 'productName', false),
    ('type3', 'view', 'tas:productCode', 'Title', false)
),
rule_table AS (
  SELECT s.family, s.siteseq, d.logtype, d.code_key, d.name_key, d.code_from_url
  FROM (SELECT DISTINCT family, CAST(siteseq AS VARCHAR) AS siteseq FROM site_families) s
  JOIN dialect d ON d.family = s.family
)
