-- Sales by day and the customer's region.
-- uses: hist_sales_day
SELECT day, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, sum(COLUMNS(['revenue', 'cogs', 'gross_margin']))
FROM hist_sales_day
GROUP BY day, region
