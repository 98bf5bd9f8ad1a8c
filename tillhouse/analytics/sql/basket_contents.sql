-- The distinct products of each order.
-- uses: ref_hist_sales
SELECT DISTINCT order_id, product_id FROM ref_hist_sales WHERE product_id IS NOT NULL
