SELECT userid, substring(userid, 1, 100) AS user_id_100 FROM tracking_log
