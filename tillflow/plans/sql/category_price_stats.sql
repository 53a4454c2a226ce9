SELECT product_category,
       count(*) AS priced,
       avg(product_price) AS mean_price,
       stddev_samp(product_price) AS stddev_price,
       min(product_price) AS min_price,
       quantile_cont(product_price, 0.25) AS p25_price,
       quantile_cont(product_price, 0.5) AS median_price,
       quantile_cont(product_price, 0.75) AS p75_price,
       max(product_price) AS max_price
FROM purchases
WHERE isfinite(product_price)
GROUP BY ALL
