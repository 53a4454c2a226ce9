-- Repairs field by field, where the job rewrites whole lines.
WITH split AS (
    SELECT line_id,
           regexp_full_match(raw_line, '[^;,"]*(;[^;,"]*){4}') AS semicolons,
           IF(semicolons, [nullif(field, '') FOR field IN string_split(raw_line, ';')], fields) AS parts
    FROM line_fields
    WHERE delivery = 'purchases'
),
mended AS (
    SELECT *,
           parts[3] LIKE '$%' AS currency_sign,
           regexp_full_match(parts[3], '-?\d+,(\d\d?|\d{4,})') AS decimal_comma,
           CASE WHEN currency_sign THEN parts[3][2:]
                WHEN decimal_comma THEN replace(parts[3], ',', '.')
                ELSE parts[3] END AS price,
           regexp_extract(parts[5], '^ *(\d{1,3}(?:\.\d{1,3}){3})(:\d+)? *$', 1) AS client_ip
    FROM split
    WHERE regexp_full_match(coalesce(array_to_string(parts[6:], ''), ''), '\w*')
)
SELECT line_id, parts[1] AS product_name, parts[2] AS product_category, try_cast(price AS DOUBLE) AS product_price,
       parts[4] AS tstmp, client_ip,
       [repair FOR repair IN [
           IF(semicolons, 'semicolons', NULL),
           IF(currency_sign, 'currency_sign', NULL),
           IF(decimal_comma, 'decimal_comma', NULL),
           IF(len(parts) > 5, 'extra_fields', NULL),
           IF(client_ip <> parts[5], 'padded_address', NULL)
       ] IF repair IS NOT NULL] AS repairs
FROM mended
WHERE len(repairs) > 0
    AND regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(product_price)
    AND list_max(try_cast(string_split(client_ip, '.') AS INTEGER[])) <= 255
    AND regexp_extract(tstmp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
        IN (SELECT time_text FROM times WHERE event_time IS NOT NULL)
