-- Files in which at least half of the records came in an earlier file too.
WITH records AS (
    SELECT 'products' AS feed, * FROM products_raw
    UNION ALL SELECT 'partner_orders', * FROM partner_orders_raw
    UNION ALL
    SELECT 'sales_tx',
           CAST(json_array(order_id, order_ts, customer_id, email, country, amount, currency, payment_type) AS VARCHAR),
           _loaded_at, _file_name, _file_row
    FROM sales_tx_raw
)
SELECT feed, _loaded_at, _file_name, count(*) AS row_count, count(*) FILTER (delivery > 1) AS repeated_rows
FROM (SELECT *, rank() OVER (PARTITION BY feed, payload ORDER BY _loaded_at, _file_name) AS delivery FROM records)
GROUP BY ALL
HAVING 2 * repeated_rows >= row_count
