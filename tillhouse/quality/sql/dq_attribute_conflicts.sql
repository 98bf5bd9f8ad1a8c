-- Products and customers with more than one value of an attribute.
-- uses: ref_hist_sales, ref_sales_tx
SELECT attribute, entity_id, count(*) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT 'product_category' AS attribute, product_id AS entity_id, category AS value FROM ref_hist_sales
    UNION SELECT 'customer_email', customer_id, email FROM ref_sales_tx WHERE email IS NOT NULL
    UNION SELECT 'customer_country', customer_id, country FROM ref_sales_tx WHERE country IS NOT NULL
    UNION SELECT 'customer_region', customer_id, region FROM ref_sales_tx WHERE region IS NOT NULL
)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
