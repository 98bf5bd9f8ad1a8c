-- The latest version of each order, with its region.
-- uses: latest_transactions, country_region_map
SELECT order_id, order_ts, CAST(customer_id AS VARCHAR) AS customer_id, email, country, region, amount, currency,
       payment_type, _loaded_at, _file_name
FROM latest_transactions LEFT JOIN country_region_map USING (country)
