WITH cohorts AS (
    SELECT client_ip, min(purchase_date) AS cohort_date, count(*) OVER (PARTITION BY cohort_date) AS cohort_clients
    FROM client_sales
    GROUP BY client_ip
)
SELECT cohort_date, (purchase_date - cohort_date)::INTEGER AS days_since,
       count(DISTINCT client_ip) AS active_clients, cohort_clients, active_clients / cohort_clients AS retention
FROM client_sales JOIN cohorts USING (client_ip)
GROUP BY cohort_date, days_since, cohort_clients
