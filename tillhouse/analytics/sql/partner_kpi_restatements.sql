-- Partner KPIs before June 2025 that differ between the close of May and now.
-- uses: order_changes
WITH versions AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * unit_price AS worth,
           lead(_loaded_at) OVER (PARTITION BY partner_order_id ORDER BY _loaded_at, _file_row, _file_name) AS until,
           _loaded_at < DATE '2025-06-01' AND coalesce(until >= DATE '2025-06-01', true) AS was_reported,
           until IS NULL AS is_final
    FROM order_changes
)
SELECT CAST(event_ts AS DATE) AS day, partner,
       count(*) FILTER (was_reported) AS reported_orders,
       CAST(coalesce(sum(quantity) FILTER (was_reported), 0) AS BIGINT) AS reported_units,
       coalesce(sum(worth) FILTER (was_reported), 0) AS reported_revenue,
       count(*) FILTER (is_final) AS final_orders,
       CAST(coalesce(sum(quantity) FILTER (is_final), 0) AS BIGINT) AS final_units,
       coalesce(sum(worth) FILTER (is_final), 0) AS final_revenue
FROM versions
WHERE event_ts < DATE '2025-06-01'
GROUP BY day, partner
HAVING (reported_orders, reported_units, reported_revenue) <> (final_orders, final_units, final_revenue)
