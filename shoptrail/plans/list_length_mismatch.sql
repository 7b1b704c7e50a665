-- with: rules routed
SELECT maid, siteseq, logtype, "timestamp", n_codes, n_names
FROM (
  SELECT maid, siteseq, logtype, "timestamp",
    CAST(len(string_split(regexp_replace(regexp_replace(productCode, '[^"],+|,+[^"]', '', 'g'), '^\[|\]$|"', '', 'g'), ',')) AS INTEGER) AS n_codes,
    CAST(len(string_split(regexp_replace(regexp_replace(productName, '[^"],+|,+[^"]', '', 'g'), '^\[|\]$|"', '', 'g'), ',')) AS INTEGER) AS n_names
  FROM routed
)
WHERE n_codes IS DISTINCT FROM n_names
