-- with: rules routed
SELECT code_stripped, name_stripped,
  string_split(regexp_replace(code_stripped, '^\[|\]$|"', '', 'g'), ',') AS codes,
  string_split(regexp_replace(name_stripped, '^\[|\]$|"', '', 'g'), ',') AS names
FROM (
  SELECT regexp_replace(productCode, '[^"],+|,+[^"]', '', 'g') AS code_stripped,
         regexp_replace(productName, '[^"],+|,+[^"]', '', 'g') AS name_stripped
  FROM routed
)
