SELECT DISTINCT maid, info, userid, custid, "timestamp", logtype, custom, yyyymm FROM tracking_log
