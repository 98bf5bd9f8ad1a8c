-- Partner sales by day, category and brand.
-- uses: dated_partner_orders, ref_products
SELECT day, partner, category, brand, count(DISTINCT partner_order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(worth) AS revenue
FROM dated_partner_orders LEFT JOIN ref_products USING (sku)
GROUP BY day, partner, category, brand
