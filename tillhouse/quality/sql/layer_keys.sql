-- The business key of every raw and refined row.
-- uses: raw_keys, ref_sales_tx, ref_products, ref_partner_orders
SELECT 'RAW' AS layer, feed, key_value FROM raw_keys
UNION ALL SELECT 'REF', 'sales_tx', CAST(order_id AS VARCHAR) FROM ref_sales_tx
UNION ALL SELECT 'REF', 'products', sku FROM ref_products
UNION ALL SELECT 'REF', 'partner_orders', CAST(partner_order_id AS VARCHAR) FROM ref_partner_orders
