-- Sales by day, category and subcategory.
-- uses: hist_sales_day
SELECT day, category, subcategory, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(COLUMNS(['revenue', 'cogs', 'gross_margin']))
FROM hist_sales_day
GROUP BY day, category, subcategory
