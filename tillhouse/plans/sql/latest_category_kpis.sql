-- The ten most recent rows of the category KPIs.
-- uses: kpi_daily_category_sales
FROM kpi_daily_category_sales ORDER BY day DESC, category NULLS LAST, subcategory NULLS LAST LIMIT 10
