SELECT custom,
  (
    SELECT CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END
    FROM json_each(CASE WHEN json_valid(custom) THEN CASE WHEN json_type(custom) = 'OBJECT' THEN custom END END) e WHERE e.key = 'productCode' AND json_type(e.value) <> 'NULL'
    ORDER BY e.id DESC LIMIT 1) AS productCode,
  (
    SELECT CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END
    FROM json_each(CASE WHEN json_valid(custom) THEN CASE WHEN json_type(custom) = 'OBJECT' THEN custom END END) e WHERE e.key = 'productName' AND json_type(e.value) <> 'NULL'
    ORDER BY e.id DESC LIMIT 1) AS productName
FROM tracking_log
