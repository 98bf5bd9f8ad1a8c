-- Region KPIs from the lines that each role may see.
-- uses: hist_sales_day
SELECT role_name, day, region, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, sum(COLUMNS(['revenue', 'cogs', 'gross_margin']))
FROM hist_sales_day JOIN (SELECT DISTINCT * FROM region_access WHERE role_name IS NOT NULL) USING (country)
GROUP BY role_name, day, region
