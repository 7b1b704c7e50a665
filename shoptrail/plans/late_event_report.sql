-- with: log_time
SELECT yyyymm, strftime(timezone('UTC', instant), '%Y%m') AS event_month, count(*) AS n_events
FROM timed GROUP BY ALL
