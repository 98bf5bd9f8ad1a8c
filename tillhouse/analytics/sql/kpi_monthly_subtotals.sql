-- Monthly sales by category and subcategory, with subtotals.
-- uses: hist_sales_day
SELECT CASE grouping(month, category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month, category, subcategory, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, sum(COLUMNS(['revenue', 'cogs', 'gross_margin']))
FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM hist_sales_day)
GROUP BY ROLLUP (month, category, subcategory)
HAVING count(*) > 0
