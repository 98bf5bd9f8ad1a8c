-- What each role's extract of the transactions holds.
-- uses: ref_sales_tx
SELECT role_name, count(_loaded_at) AS row_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT sale.country) AS countries, coalesce(sum(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM region_access WHERE role_name IS NOT NULL) entitled
LEFT JOIN ref_sales_tx sale ON sale.country = entitled.country
GROUP BY role_name
