-- The business key and lineage of every raw row that has lineage.
-- uses: product_versions, extract_fields_lenient
SELECT 'sales_tx' AS feed, CAST(order_id AS VARCHAR) AS key_value, _loaded_at, _file_name, _file_row FROM sales_tx_raw
UNION ALL SELECT 'products', sku, _loaded_at, _file_name, _file_row FROM product_versions
UNION ALL SELECT 'partner_orders', CAST(partner_order_id AS VARCHAR), _loaded_at, _file_name, _file_row
          FROM extract_fields_lenient
