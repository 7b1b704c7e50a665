SELECT info.siteseq AS siteseq, maid, userid, "timestamp", logtype FROM tracking_log
