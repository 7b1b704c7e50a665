SELECT siteseq, logtype, sum(copies) AS n_rows, count(*) AS n_distinct_rows
FROM (
  SELECT info.siteseq AS siteseq, logtype, count(*) AS copies
  FROM tracking_log GROUP BY maid, info, userid, custid, "timestamp", logtype, custom, yyyymm
)
GROUP BY siteseq, logtype HAVING sum(copies) > count(*)
