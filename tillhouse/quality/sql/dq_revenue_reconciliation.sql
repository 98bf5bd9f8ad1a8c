-- Monthly revenue at each stage from raw history to the KPI tables.
-- uses: hist_sales_quarantine, ref_hist_sales, kpi_daily_region_sales, kpi_daily_product_sales
-- uses: kpi_daily_category_sales, kpi_daily_country_sales, kpi_daily_product_sales_enriched
SELECT CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(COLUMNS('_revenue$')), 0)
FROM (
    SELECT order_date AS day, revenue AS raw_revenue FROM hist_sales_raw
    UNION ALL BY NAME SELECT order_date AS day, revenue AS rejected_revenue FROM hist_sales_quarantine
    UNION ALL BY NAME SELECT order_date AS day, revenue AS refined_revenue FROM ref_hist_sales
    UNION ALL BY NAME SELECT day, revenue AS region_revenue FROM kpi_daily_region_sales
    UNION ALL BY NAME SELECT day, revenue AS product_revenue FROM kpi_daily_product_sales
    UNION ALL BY NAME SELECT day, revenue AS category_revenue FROM kpi_daily_category_sales
    UNION ALL BY NAME SELECT day, revenue AS country_revenue FROM kpi_daily_country_sales
    UNION ALL BY NAME SELECT day, revenue AS enriched_revenue FROM kpi_daily_product_sales_enriched
)
GROUP BY month
