-- Only the rows delivered into the 201906 month folder.
tracking_log AS (SELECT * FROM tracking_log WHERE yyyymm = '201906')
