-- The partner documents that name an order.
-- uses: extract_fields_lenient
SELECT * FROM extract_fields_lenient WHERE partner_order_id IS NOT NULL
