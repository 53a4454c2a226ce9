SELECT purchase_date,
       count(*) AS lines,
       count(*) FILTER (lag_ms > 3600000) AS over_one_hour,
       list(lag_ms ORDER BY lag_ms)[ceil(0.5 * lines)::BIGINT] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms)[ceil(0.99 * lines)::BIGINT] AS p99_lag_ms,
       max(received_at) AS last_received_at
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(utc_time) AS lag_us,
           lag_us // 1000 - (lag_us % 1000 < 0)::INTEGER AS lag_ms
    FROM timed_lines
)
WHERE utc_time IS NOT NULL
GROUP BY purchase_date
