-- Every catalogue document, typed.
SELECT doc ->> '$.sku' AS sku, doc ->> '$.product_name' AS product_name, doc ->> '$.category' AS category,
       doc ->> '$.brand' AS brand,
       CASE WHEN json_type(doc, '$.price') = 'DOUBLE' OR regexp_full_match(doc ->> '$.price', '[+-]?\d+(\.\d+)?')
            THEN TRY_CAST(doc ->> '$.price' AS DECIMAL(10, 2)) END AS price,
       doc ->> '$.currency' AS currency, _loaded_at, _file_name, _file_row
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM products_raw)
