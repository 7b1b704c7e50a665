-- Line items with product lists parsed as JSON arrays (other text kept whole), paired by position.
json_tokens AS (
  SELECT maid, siteseq, userid, logtype,
    strftime(timezone('Asia/Seoul', instant), '%Y-%m-%d') AS transaction_date,
    strftime(timezone('Asia/Seoul', instant), '%H:%M:%S') AS transaction_time,
    CASE WHEN productCode IS NULL THEN NULL
         WHEN productCode LIKE '[%]' AND json_valid(productCode) AND json_type(productCode) = 'ARRAY'
           THEN list_transform(json_extract(productCode, '$[*]'), lambda x:
                  CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL
                       ELSE CAST(x AS VARCHAR) END)
         ELSE [productCode] END AS codes,
    CASE WHEN productName IS NULL THEN NULL
         WHEN productName LIKE '[%]' AND json_valid(productName) AND json_type(productName) = 'ARRAY'
           THEN list_transform(json_extract(productName, '$[*]'), lambda x:
                  CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' WHEN json_type(x) = 'NULL' THEN NULL
                       ELSE CAST(x AS VARCHAR) END)
         ELSE [productName] END AS names
  FROM timed
),
line_items AS (
  SELECT maid, siteseq, userid, transaction_date, transaction_time, logtype,
         codes[i] AS productCode, names[i] AS productName
  FROM (SELECT *, unnest(generate_series(1, greatest(len(codes), len(names)))) AS i
        FROM json_tokens WHERE codes IS NOT NULL AND names IS NOT NULL AND greatest(len(codes), len(names)) > 0)
  UNION ALL
  SELECT maid, siteseq, userid, transaction_date, transaction_time, logtype, NULL, NULL
  FROM json_tokens WHERE codes IS NULL OR names IS NULL OR greatest(len(codes), len(names)) = 0
)
