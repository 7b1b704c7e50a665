SELECT "timestamp", regexp_replace("timestamp", '(\d+-\d+-\d+T\d+:\d+:\d+)Z', '\1.000Z', 'g') AS padded
FROM tracking_log
