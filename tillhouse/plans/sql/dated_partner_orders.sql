-- The refined partner orders that have a time, with their day and value.
-- uses: ref_partner_orders
SELECT *, CAST(CAST(event_ts AS DATE) AS TIMESTAMP) AS day, CAST(quantity AS DECIMAL(20, 0)) * unit_price AS worth
FROM ref_partner_orders
WHERE event_ts IS NOT NULL
