SELECT url, regexp_extract(url, '([^/]*)$', 1) AS code
FROM (
  SELECT (
    SELECT CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END
    FROM json_each(CASE WHEN json_valid(custom) THEN CASE WHEN json_type(custom) = 'OBJECT' THEN custom END END) e WHERE e.key = 'og:url' AND json_type(e.value) <> 'NULL'
    ORDER BY e.id DESC LIMIT 1) AS url
  FROM tracking_log
)
WHERE url IS NOT NULL
