SELECT siteseq, list_sort(list_distinct(list(family))) AS families, count(*) AS n_entries
FROM site_families GROUP BY siteseq HAVING count(*) > 1
