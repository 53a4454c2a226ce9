WITH stored AS (
    SELECT network, min(geoname_id) AS old_geoname_id
    FROM geo_blocks
    WHERE network NOT IN ('', 'network')
    GROUP BY ALL
),
delivered AS (
    SELECT fields[1] AS network, first(integers[2] ORDER BY line_id DESC) AS new_geoname_id
    FROM line_fields
    WHERE delivery = 'blocks' AND trim(network, ' ') <> '' AND network <> 'network'
    GROUP BY network
)
SELECT network, old_geoname_id, new_geoname_id,
       CASE WHEN stored.network IS NULL THEN 'inserted'
            WHEN delivered.network IS NULL THEN 'deleted'
            WHEN old_geoname_id IS NOT DISTINCT FROM new_geoname_id THEN 'unchanged'
            ELSE 'updated' END AS change
FROM stored FULL JOIN delivered USING (network)
