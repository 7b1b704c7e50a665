-- with: rules routed local_time line_items_json activity
SELECT * FROM activity
