WITH
-- The fields of every delivered line. Empty and missing fields are null.
line_fields AS NOT MATERIALIZED (
    SELECT delivery, line_id, raw_line,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
           [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS BIGINT) END
            FOR field IN fields] AS integers,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                 THEN try_cast(field AS DOUBLE) END
            FOR field IN fields] AS decimals,
           [CASE WHEN lower(field) IN ('1', 'true') THEN true WHEN lower(field) IN ('0', 'false') THEN false END
            FOR field IN fields] AS flags
    FROM (
        SELECT 'purchases' AS delivery, line_id, raw_line FROM purchase_lines
        UNION ALL SELECT 'blocks', line_id, raw_line FROM geo_block_lines
        UNION ALL SELECT 'locations', line_id, raw_line FROM geo_location_lines
    )
    WHERE trim(raw_line, ' ') <> ''
),

-- Every valid dotted address that occurs anywhere, with its number.
addresses AS (
    SELECT dotted, octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS address
    FROM (
        SELECT dotted, try_cast(string_split(dotted, '.') AS INTEGER[])::BIGINT[] AS octets
        FROM (
            SELECT client_ip AS dotted FROM purchases
            UNION SELECT split_part(network, '/', 1) FROM geo_blocks
            UNION SELECT fields[5] FROM line_fields WHERE delivery = 'purchases'
            UNION SELECT split_part(fields[1], '/', 1) FROM line_fields WHERE delivery = 'blocks'
        )
        WHERE regexp_full_match(dotted, '\d{1,3}(\.\d{1,3}){3}')
    )
    WHERE list_max(octets) <= 255
),

-- Every valid network of either release. Its address keeps any host bits.
networks AS (
    SELECT network, address, network_size, power(2, 32 - network_size)::BIGINT AS span
    FROM (
        SELECT network, try_cast(regexp_extract(network, '^[^/]*/(\d{1,2})$', 1) AS INTEGER) AS network_size
        FROM (SELECT network FROM geo_blocks UNION SELECT fields[1] FROM line_fields WHERE delivery = 'blocks')
    )
    JOIN addresses ON dotted = split_part(network, '/', 1)
    WHERE network_size <= 32
),

-- Every address masked to every length, and so with every network that it matches.
prefixes AS (
    SELECT dotted, address, bits::INTEGER AS network_size, address >> (32 - bits) << (32 - bits) AS prefix
    FROM (SELECT *, unnest(range(33)) AS bits FROM addresses)
),
containment AS (
    SELECT dotted, network, networks.network_size
    FROM prefixes JOIN networks ON prefixes.network_size = networks.network_size AND prefix = networks.address
),

-- Every text with a time in it: the first match, the time that it states, and that time in UTC.
times AS (
    SELECT stamped, time_text,
           CASE WHEN time_text >= '0001' AND time_text[12:13] < '24' AND time_text[18:19] < '60'
                THEN try_cast(time_text AS TIMESTAMP) END AS event_time,
           event_time - to_minutes(CASE
               WHEN zone_offset = 'Z' THEN 0
               WHEN zone_offset[2:] BETWEEN '00:00' AND '18:00' AND zone_offset[5:] < '60'
                   THEN (zone_offset[1] || '1')::INTEGER * (zone_offset[2:3]::INTEGER * 60 + zone_offset[5:]::INTEGER)
           END) AS utc_time
    FROM (
        SELECT stamped, unnest(regexp_extract(
            stamped, '(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})(Z|[+-]\d\d:\d\d)?', ['time_text', 'zone_offset']))
        FROM (
            SELECT tstmp AS stamped FROM purchases
            UNION SELECT raw_line FROM purchase_lines
            UNION SELECT fields[4] FROM line_fields WHERE delivery = 'purchases'
        )
    )
    WHERE time_text <> ''
),

sales AS NOT MATERIALIZED (
    SELECT purchases.*, address, event_time, utc_time, event_time::DATE AS purchase_date,
           CASE WHEN isfinite(product_price) THEN product_price END AS price
    FROM purchases LEFT JOIN addresses ON dotted = client_ip LEFT JOIN times ON stamped = tstmp
),
client_sales AS NOT MATERIALIZED (SELECT * FROM sales WHERE client_ip <> '' AND event_time IS NOT NULL),
timed_lines AS NOT MATERIALIZED (
    SELECT purchase_lines.*, time_text, event_time, utc_time, event_time::DATE AS purchase_date
    FROM purchase_lines LEFT JOIN times ON stamped = raw_line
),

named_blocks AS NOT MATERIALIZED (
    SELECT * FROM geo_blocks JOIN geo_locations USING (geoname_id) WHERE country_name <> ''
),
used_blocks AS (
    SELECT country_name, network_size, span, address AS first_address, address + span - 1 AS last_address
    FROM named_blocks JOIN networks USING (network)
    WHERE address % span = 0
),

-- One row per sale and block of a named country that contains its address.
located_sales AS NOT MATERIALIZED (
    SELECT * FROM sales JOIN containment ON dotted = client_ip JOIN named_blocks USING (network)
),

-- One row per pair of adjacent purchases of different products within a visit.
steps AS (
    SELECT lag(product_name) OVER history AS source, product_name AS target
    FROM client_sales
    WHERE product_name <> ''
    WINDOW history AS (PARTITION BY client_ip ORDER BY event_time, product_name)
    QUALIFY source <> target AND event_time <= lag(event_time) OVER history + INTERVAL 30 MINUTE
)
