-- The catalogue document of each SKU that arrived last.
-- uses: product_versions
SELECT DISTINCT ON (sku) * EXCLUDE (_file_row)
FROM product_versions
ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC
