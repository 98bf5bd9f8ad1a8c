-- The daily orders and revenue of the three sales feeds.
-- uses: ref_sales_tx, ref_hist_sales, dated_partner_orders
SELECT day, count(DISTINCT tx_id) AS tx_orders, coalesce(sum(amount), 0) AS tx_revenue,
       count(DISTINCT order_id) AS history_orders, coalesce(sum(revenue), 0) AS history_revenue,
       count(DISTINCT partner_order_id) AS partner_orders, coalesce(sum(worth), 0) AS partner_revenue
FROM (
    SELECT CAST(order_ts AS DATE) AS day, order_id AS tx_id, amount FROM ref_sales_tx
    UNION ALL BY NAME SELECT order_date AS day, order_id, revenue FROM ref_hist_sales
    UNION ALL BY NAME SELECT CAST(day AS DATE) AS day, partner_order_id, worth FROM dated_partner_orders
)
WHERE day IS NOT NULL
GROUP BY day
