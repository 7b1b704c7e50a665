-- with: rules routed local_time line_items
SELECT siteseq,
  count(*) AS n_items,
  count(*) FILTER (WHERE userid IS NULL AND maid IS NOT NULL) AS n_by_maid,
  count(*) FILTER (WHERE userid IS NULL AND maid IS NULL) AS n_no_identity,
  count(*) FILTER (WHERE userid = '') AS n_empty_userid
FROM line_items GROUP BY siteseq
