SELECT line_id, raw_line,
       CASE WHEN fields IS NULL THEN 'blank'
            WHEN NOT regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*)){5}') THEN 'fields'
            WHEN isfinite(decimals[3]) IS NOT TRUE THEN 'price'
            WHEN event_time IS NULL THEN 'time'
            WHEN address IS NULL THEN 'address' END AS reason
FROM purchase_lines
LEFT JOIN (SELECT line_id, fields, decimals FROM line_fields WHERE delivery = 'purchases') USING (line_id)
LEFT JOIN times ON stamped = fields[4]
LEFT JOIN addresses ON dotted = fields[5]
WHERE reason IS NOT NULL
