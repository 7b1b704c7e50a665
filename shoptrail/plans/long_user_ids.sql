-- with: rules routed local_time line_items activity
SELECT userid, user_id_100, n_items, count(*) OVER (PARTITION BY user_id_100) AS n_sharing
FROM (
  SELECT userid, substring(userid, 1, 100) AS user_id_100, count(*) AS n_items
  FROM resolved WHERE length(userid) > 100 GROUP BY userid
)
