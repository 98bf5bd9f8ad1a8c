-- The last document of each SKU in each load.
-- uses: product_versions
SELECT DISTINCT ON (sku, _loaded_at) *
FROM product_versions
WHERE sku IS NOT NULL
ORDER BY _file_row DESC, _file_name DESC
