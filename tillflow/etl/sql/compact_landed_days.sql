SELECT purchase_date, count(*) AS purchases,
       count(*) FILTER (isfinite(price)) AS priced, sum(price) FILTER (isfinite(price)) AS money_spent
FROM timed_lines
JOIN (SELECT line_id, decimals[3] AS price FROM line_fields WHERE delivery = 'purchases') USING (line_id)
GROUP BY ALL
