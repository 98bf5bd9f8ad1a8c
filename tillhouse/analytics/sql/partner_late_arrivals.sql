-- Order versions by partner and delay, and how many came out of order.
-- uses: order_changes
SELECT partner, CAST(CAST(_loaded_at AS DATE) - CAST(event_ts AS DATE) AS INTEGER) AS lag_days, count(*) AS versions,
       count(*) FILTER (event_ts < newest) AS out_of_order
FROM (
    SELECT *, max(event_ts) OVER (PARTITION BY partner_order_id ORDER BY _loaded_at, _file_row, _file_name) AS newest
    FROM order_changes WHERE event_ts IS NOT NULL
)
GROUP BY ALL
