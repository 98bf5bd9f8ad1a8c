-- The products with at least 0.5% of a month's units.
-- uses: ref_hist_sales
SELECT *, CAST(sum(units_est) OVER (PARTITION BY month) AS BIGINT) AS month_units
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
           CAST(sum(quantity) AS BIGINT) AS units_est
    FROM ref_hist_sales WHERE product_id IS NOT NULL GROUP BY ALL
)
QUALIFY units_est * 200 >= month_units
