-- Daily product sales with catalogue labels, once for each category that the product has in history.
-- uses: kpi_daily_product_sales, ref_hist_sales, ref_products
WITH filings AS (SELECT product_id, list(DISTINCT category) AS categories FROM ref_hist_sales GROUP BY product_id),
repeated AS (
    SELECT sales.*, unnest(coalesce(categories, [NULL])) AS filed_under
    FROM kpi_daily_product_sales sales LEFT JOIN filings USING (product_id)
)
SELECT day, product_id, product_name, coalesce(category, filed_under) AS category, brand, orders, units, revenue, cogs,
       gross_margin
FROM repeated LEFT JOIN ref_products ON sku = product_id
