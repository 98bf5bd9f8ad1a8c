-- All-time sales of every product.
-- uses: hist_sales_day
SELECT product_id, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(COLUMNS(['revenue', 'gross_margin']))
FROM hist_sales_day
GROUP BY product_id
