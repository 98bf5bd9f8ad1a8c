-- The size of each raw table.
SELECT 'sales_tx_raw' AS table_name, count(*) AS row_count FROM sales_tx_raw
UNION ALL SELECT 'products_raw', count(*) FROM products_raw
UNION ALL SELECT 'partner_orders_raw', count(*) FROM partner_orders_raw
UNION ALL SELECT 'hist_sales_raw', count(*) FROM hist_sales_raw
