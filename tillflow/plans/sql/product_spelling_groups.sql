SELECT lower(trim(regexp_replace(nfc_normalize(product_name), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')) AS normal_name,
       count(*) AS spellings,
       sum(sold)::BIGINT AS products_sold,
       first(product_name ORDER BY sold DESC, product_name) AS main_spelling,
       max(sold) AS main_products_sold
FROM (SELECT product_name, count(*) AS sold FROM purchases GROUP BY ALL)
WHERE normal_name <> ''
GROUP BY normal_name
HAVING spellings > 1
