SELECT * EXCLUDE (file_id, line_no, landed_at) FROM {{delivered_rows}}
