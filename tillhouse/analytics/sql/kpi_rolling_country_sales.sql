-- Each country's sales in the 28 days up to each day on which it sold.
-- uses: ref_hist_sales
SELECT day, ends.country, count(DISTINCT order_id) AS orders_28d, count(DISTINCT customer_id) AS customers_28d,
       CAST(sum(quantity) AS BIGINT) AS units_28d, sum(revenue) AS revenue_28d
FROM (SELECT DISTINCT order_date AS day, country FROM ref_hist_sales) ends
JOIN (SELECT *, order_date + CAST(unnest(range(28)) AS INTEGER) AS counts_on FROM ref_hist_sales) line
    ON counts_on = day AND line.country IS NOT DISTINCT FROM ends.country
GROUP BY ALL
