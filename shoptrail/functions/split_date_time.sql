-- with: log_time
SELECT "timestamp",
  strftime(timezone('Asia/Seoul', instant), '%Y-%m-%d') AS transaction_date,
  strftime(timezone('Asia/Seoul', instant), '%H:%M:%S') AS transaction_time
FROM timed
