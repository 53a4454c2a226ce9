SELECT purchase_date, raw_line FROM timed_lines
