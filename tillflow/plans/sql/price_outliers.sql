SELECT purchases.*, median_price, IF(product_price > 5 * median_price, 'high', 'low') AS direction
FROM purchases
JOIN (
    SELECT product_name, median(product_price) AS median_price
    FROM purchases
    WHERE product_name <> '' AND isfinite(product_price)
    GROUP BY ALL
    HAVING count(*) >= 5 AND median_price > 0
) USING (product_name)
WHERE isfinite(product_price) AND product_price NOT BETWEEN median_price / 5 AND median_price * 5
