WITH RECURSIVE
strong AS (
    SELECT source, target
    FROM steps
    GROUP BY source, target
    QUALIFY count(*) >= 2 AND count(*) * 10 >= sum(count(*)) OVER (PARTITION BY source)
),
links AS (SELECT source, target FROM strong UNION SELECT target, source FROM strong),
reached AS (
    SELECT source AS origin, source AS product_name FROM links
    UNION
    SELECT origin, target FROM reached JOIN links ON source = product_name WHERE origin < target
)
SELECT product_name, min(origin) AS group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM reached
GROUP BY product_name
