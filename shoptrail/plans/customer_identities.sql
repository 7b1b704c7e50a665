WITH RECURSIVE links AS (
  SELECT DISTINCT CASE WHEN maid NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN maid END AS maid,
         info.siteseq AS siteseq, CASE WHEN info.siteseq IS NOT NULL AND userid <> '' THEN userid END AS userid
  FROM tracking_log
),
shared AS (SELECT maid FROM links WHERE maid IS NOT NULL GROUP BY maid HAVING count(DISTINCT userid) > 10),
own AS (SELECT * FROM links WHERE maid IS NOT NULL AND userid IS NOT NULL AND maid NOT IN (SELECT maid FROM shared)),
reach(maid, other) AS (
  SELECT DISTINCT maid, maid FROM own
  UNION
  SELECT r.maid, b.maid FROM reach r JOIN own a ON a.maid = r.other JOIN own b ON b.siteseq = a.siteseq AND b.userid = a.userid
),
persons AS (SELECT maid, min(other COLLATE "C") AS person FROM reach GROUP BY maid)
SELECT 'member' AS kind, l.siteseq, l.userid AS id, min(p.person COLLATE "C") AS person
FROM links l LEFT JOIN persons p ON p.maid = l.maid WHERE l.userid IS NOT NULL GROUP BY l.siteseq, l.userid
UNION ALL
SELECT 'device', NULL, d.maid, CASE WHEN d.maid NOT IN (SELECT maid FROM shared) THEN coalesce(p.person, d.maid) END
FROM (SELECT DISTINCT maid FROM links WHERE maid IS NOT NULL) d LEFT JOIN persons p ON p.maid = d.maid
