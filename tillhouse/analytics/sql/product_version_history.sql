-- Each SKU's periods of unchanged attributes.
-- uses: catalogue_by_load
WITH starts AS (
    SELECT *, json_array(product_name, category, brand, price, currency) AS content
    FROM catalogue_by_load
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY sku ORDER BY _loaded_at)
)
SELECT sku, _loaded_at AS valid_from, lead(_loaded_at) OVER (PARTITION BY sku ORDER BY _loaded_at) AS valid_to,
       product_name, category, brand, price, currency
FROM starts
