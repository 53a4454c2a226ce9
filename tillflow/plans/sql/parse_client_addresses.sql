SELECT client_ip,
       CASE WHEN client_ip IS NOT NULL THEN address IS NOT NULL END AS is_valid,
       address AS ip_number,
       CASE WHEN is_valid THEN regexp_replace(client_ip, '\b0+(\d)', '\1', 'g') END AS canonical_ip,
       count(*) AS purchases
FROM sales
GROUP BY client_ip, address
