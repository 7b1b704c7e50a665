-- with: rules
SELECT info.siteseq AS siteseq, logtype, count(*) AS n_events
FROM tracking_log t
WHERE NOT EXISTS (SELECT 1 FROM rule_table r WHERE r.siteseq = t.info.siteseq AND r.logtype = t.logtype)
GROUP BY ALL
