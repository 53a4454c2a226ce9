SELECT purchase_date,
       count(*) FILTER (received_at < '2020-03-12') AS lines_before,
       count(*) FILTER (received_at >= '2020-03-12') AS lines_added,
       count(*) AS lines_after,
       CASE WHEN lines_before = 0 THEN 'created' WHEN lines_added = 0 THEN 'untouched' ELSE 'rewritten' END AS action
FROM timed_lines
GROUP BY purchase_date
