SELECT format('{}.{}.{}.0/24', address >> 24, address >> 16 & 255, address >> 8 & 255) AS subnet,
       time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
       count(*) AS purchases, sum(price) AS money_spent
FROM (SELECT *, unnest([0, 5]) AS minutes_back FROM sales)
WHERE address IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
