WITH RECURSIVE
names AS (SELECT source AS product_name FROM steps UNION SELECT target FROM steps),
-- What a name passes on, what goes to all names because it has no steps, and a zero that keeps it listed.
flows AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS direct, 0 AS to_all
    FROM steps
    GROUP BY source, target
    UNION ALL
    SELECT product_name, product_name, 0, (product_name NOT IN (SELECT source FROM steps))::INTEGER FROM names
),
scores AS (
    SELECT 0 AS iteration, product_name, 1 / count(*) OVER () AS score FROM names
    UNION ALL
    SELECT iteration + 1, target,
           (0.15 + 0.85 * sum(sum(score * to_all)) OVER ()) / count(*) OVER () + 0.85 * sum(score * direct)
    FROM scores JOIN flows ON source = product_name
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT product_name, score FROM scores WHERE iteration = 20
