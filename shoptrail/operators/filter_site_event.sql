SELECT * FROM tracking_log
WHERE logtype IN ('login', 'purchase', 'cart')
  AND info.siteseq IN (SELECT CAST(siteseq AS VARCHAR) FROM site_families WHERE family = 'default')
