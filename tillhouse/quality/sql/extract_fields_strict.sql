-- Number fields that are present in a document but have no typed value.
-- uses: product_versions, extract_fields_lenient
WITH orders AS (FROM partner_orders_raw JOIN extract_fields_lenient USING (_loaded_at, _file_name, _file_row)),
untyped AS (
    SELECT 'products' AS feed, 'price' AS field_name, *
    FROM products_raw JOIN product_versions USING (_loaded_at, _file_name, _file_row) WHERE price IS NULL
    UNION ALL BY NAME
    SELECT 'partner_orders' AS feed, *,
           unnest([if(partner_order_id IS NULL, 'partner_order_id', NULL), if(quantity IS NULL, 'quantity', NULL),
                   if(unit_price IS NULL, 'unit_price', NULL)]) AS field_name
    FROM orders
)
SELECT feed, _loaded_at, _file_name, _file_row, field_name,
       TRY_CAST(payload AS JSON) ->> ('$.' || field_name) AS raw_value
FROM untyped
WHERE raw_value IS NOT NULL
