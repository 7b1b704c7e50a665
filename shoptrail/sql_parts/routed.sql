-- Routed events with the raw product text read the way json_tuple reads it:
-- the last non-null value of the key; strings decoded, other values as compact JSON;
-- NULL for a payload that is not one valid JSON object.
routed_raw AS (
  SELECT t.maid, t.info.siteseq AS siteseq, t.userid, t."timestamp", t.logtype, t.custom,
         r.family, r.code_key, r.name_key, r.code_from_url
  FROM tracking_log t
  JOIN rule_table r ON t.info.siteseq = r.siteseq AND t.logtype = r.logtype
),
routed_values AS (
  SELECT *,
    (
      SELECT CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END
      FROM json_each(CASE WHEN json_valid(custom) THEN CASE WHEN json_type(custom) = 'OBJECT' THEN custom END END) e
      WHERE e.key = code_key AND json_type(e.value) <> 'NULL'
      ORDER BY e.id DESC LIMIT 1) AS raw_code,
    (
      SELECT CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END
      FROM json_each(CASE WHEN json_valid(custom) THEN CASE WHEN json_type(custom) = 'OBJECT' THEN custom END END) e
      WHERE e.key = name_key AND json_type(e.value) <> 'NULL'
      ORDER BY e.id DESC LIMIT 1) AS raw_name
  FROM routed_raw
),
routed AS (
  SELECT maid, siteseq, userid, "timestamp", logtype, family, custom,
         CASE WHEN code_from_url THEN regexp_extract(raw_code, '([^/]*)$', 1) ELSE raw_code END AS productCode,
         raw_name AS productName
  FROM routed_values
)
