SELECT request_id, instant AS issue_datetime, code FROM (${appeal_body_fields}) WHERE field = 'issue_datetime'
