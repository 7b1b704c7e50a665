-- with: rules
SELECT family, siteseq, logtype, code_key, name_key, code_from_url FROM rule_table
