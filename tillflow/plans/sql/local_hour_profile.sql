SELECT country_name,
       hour(timezone(zones.name, timezone('UTC', utc_time)))::INTEGER AS local_hour,
       count(*) AS purchases,
       count(*) / sum(count(*)) OVER (PARTITION BY country_name) AS share
FROM located_sales LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
WHERE utc_time IS NOT NULL AND regexp_full_match(tstmp, '[\d-]{10}T[\d:.]{12}(Z|[+-]\d\d:\d\d)')
GROUP BY country_name, local_hour
