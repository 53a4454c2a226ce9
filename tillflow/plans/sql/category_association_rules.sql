WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY client_ip, purchase_date) AS basket, product_category AS item
    FROM client_sales
    WHERE product_category <> ''
),
total AS (SELECT max(basket) AS all_baskets FROM items),
pairs AS (
    SELECT basket, [a.item, b.item] AS members
    FROM items AS a JOIN items AS b USING (basket)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) * 200 >= (FROM total)
),
frequent AS (
    SELECT members, count(*) AS baskets
    FROM (
        SELECT [item] AS members FROM items
        UNION ALL SELECT members FROM pairs
        UNION ALL SELECT members || [item] FROM pairs JOIN items USING (basket) WHERE members[2] < item
    )
    GROUP BY members
    HAVING baskets * 200 >= (FROM total)
),
rules AS (
    SELECT [member FOR member IN members IF member <> consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(members) AS consequent FROM frequent WHERE len(members) > 1)
)
SELECT rules.*, rules.baskets / given.baskets AS confidence, confidence / (alone.baskets / (FROM total)) AS lift
FROM rules
JOIN frequent AS given ON given.members = antecedent
JOIN frequent AS alone ON alone.members = [consequent]
