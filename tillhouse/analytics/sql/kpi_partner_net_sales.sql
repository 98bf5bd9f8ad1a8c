-- Partner revenue by day, with and without cancelled and returned orders.
-- uses: dated_partner_orders
SELECT CAST(day AS DATE) AS day, partner, count(*) AS orders, count(*) FILTER (is_lost) AS lost_orders,
       coalesce(sum(worth), 0) AS gross_revenue, coalesce(sum(worth) FILTER (is_lost IS NOT TRUE), 0) AS net_revenue
FROM (SELECT *, upper(trim(status, ' ')) IN ('CANCELLED', 'RETURNED') AS is_lost FROM dated_partner_orders)
WHERE partner_order_id IS NOT NULL
GROUP BY day, partner
