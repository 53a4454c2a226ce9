WITH RECURSIVE levels AS (
    SELECT 32 AS bits, address AS head, count(*) AS own_purchases, count(*) AS purchases,
           sum(count(*)) OVER ()::BIGINT AS total
    FROM sales
    WHERE address IS NOT NULL
    GROUP BY address
    UNION ALL
    SELECT bits - 1, head // 2, sum(IF(own_purchases * 200 >= total, 0, own_purchases))::BIGINT,
           sum(purchases)::BIGINT, total
    FROM levels
    WHERE bits > 0
    GROUP BY bits, head // 2, total
)
SELECT format('{}.{}.{}.{}/{}', start >> 24, start >> 16 & 255, start >> 8 & 255, start & 255, bits) AS network,
       own_purchases, purchases
FROM (SELECT *, head << (32 - bits) AS start FROM levels)
WHERE own_purchases * 200 >= total
