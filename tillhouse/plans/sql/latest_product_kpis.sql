-- The ten most recent rows of the product KPIs.
-- uses: kpi_daily_product_sales
FROM kpi_daily_product_sales ORDER BY day DESC, product_id NULLS LAST LIMIT 10
