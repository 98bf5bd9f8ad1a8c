-- The ten products with the most revenue per month and region.
-- uses: hist_sales_day, ref_products
WITH totals AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, region, product_id,
           CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
    FROM hist_sales_day WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT month, region,
       CAST(rank() OVER (PARTITION BY month, region ORDER BY revenue DESC, product_id) AS INTEGER) AS sales_rank,
       product_id, product_name, units, revenue,
       CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY month, region), 0) AS revenue_share
FROM totals LEFT JOIN ref_products ON sku = product_id
QUALIFY sales_rank <= 10
