-- with: log_time
SELECT "timestamp", timezone('Asia/Seoul', instant) AS local_time FROM timed
