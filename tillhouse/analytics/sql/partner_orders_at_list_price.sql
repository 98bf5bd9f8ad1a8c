-- Each partner order with the catalogue price known at its time.
-- uses: ref_partner_orders, catalogue_by_load
SELECT partner_order_id, event_ts, partner, sale.sku, quantity, unit_price, price AS list_price,
       listed._loaded_at AS listed_at,
       CAST(CAST(quantity AS DECIMAL(20, 0)) * (unit_price - price) AS DECIMAL(38, 2)) AS price_gap
FROM ref_partner_orders sale
ASOF LEFT JOIN catalogue_by_load listed ON listed.sku = sale.sku AND listed._loaded_at <= event_ts
WHERE partner_order_id IS NOT NULL AND event_ts IS NOT NULL
