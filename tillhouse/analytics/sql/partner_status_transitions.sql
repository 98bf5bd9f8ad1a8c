-- Changes of status between consecutive versions of an order.
-- uses: order_changes
SELECT partner, from_status, status AS to_status, count(*) AS transitions, count(DISTINCT partner_order_id) AS orders
FROM (
    SELECT *, lag(status) OVER (PARTITION BY partner_order_id ORDER BY _loaded_at, _file_row, _file_name) AS from_status
    FROM order_changes WHERE status IS NOT NULL
)
WHERE from_status <> status
GROUP BY ALL
