SELECT date_trunc('hour', received_at) AS arrival_hour,
       count(*) AS lines,
       sum(strlen(raw_line))::BIGINT AS line_bytes,
       count(*) FILTER (purchase_date IS NULL) AS undated,
       count(*) FILTER (received_at::DATE - purchase_date >= 2) AS overdue,
       count(DISTINCT purchase_date) AS day_folders
FROM timed_lines
GROUP BY ALL
