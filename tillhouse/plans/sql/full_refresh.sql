-- The rows and revenue of every dataset that a full refresh builds.
-- uses: country_region_map, ref_sales_tx, ref_products, ref_partner_orders, ref_hist_sales, ref_customers
-- uses: hist_sales_day, kpi_daily_region_sales, kpi_daily_product_sales, kpi_daily_category_sales, kpi_top_products
-- uses: kpi_daily_product_sales_enriched, kpi_daily_partner_sales, kpi_daily_partner_sales_enriched
-- uses: kpi_daily_country_sales
SELECT 'REF' AS layer, 'ref_hist_sales' AS table_name, count(*) AS row_count, sum(revenue) AS revenue
FROM ref_hist_sales
UNION ALL SELECT 'REF', 'country_region_map', count(*), NULL FROM country_region_map
UNION ALL SELECT 'REF', 'ref_sales_tx', count(*), NULL FROM ref_sales_tx
UNION ALL SELECT 'REF', 'ref_products', count(*), NULL FROM ref_products
UNION ALL SELECT 'REF', 'ref_partner_orders', count(*), NULL FROM ref_partner_orders
UNION ALL SELECT 'REF', 'ref_customers', count(*), NULL FROM ref_customers
UNION ALL SELECT 'FINAL', 'hist_sales_day', count(*), sum(revenue) FROM hist_sales_day
UNION ALL SELECT 'FINAL', 'kpi_daily_region_sales', count(*), sum(revenue) FROM kpi_daily_region_sales
UNION ALL SELECT 'FINAL', 'kpi_daily_product_sales', count(*), sum(revenue) FROM kpi_daily_product_sales
UNION ALL SELECT 'FINAL', 'kpi_daily_category_sales', count(*), sum(revenue) FROM kpi_daily_category_sales
UNION ALL SELECT 'FINAL', 'kpi_daily_country_sales', count(*), sum(revenue) FROM kpi_daily_country_sales
UNION ALL SELECT 'FINAL', 'kpi_daily_partner_sales', count(*), sum(revenue) FROM kpi_daily_partner_sales
UNION ALL SELECT 'FINAL', 'kpi_top_products', count(*), sum(revenue) FROM kpi_top_products
UNION ALL SELECT 'FINAL', 'kpi_daily_product_sales_enriched', count(*), sum(revenue)
          FROM kpi_daily_product_sales_enriched
UNION ALL SELECT 'FINAL', 'kpi_daily_partner_sales_enriched', count(*), sum(revenue)
          FROM kpi_daily_partner_sales_enriched
