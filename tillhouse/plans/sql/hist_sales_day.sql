-- Valid history lines with their customer's region and their margin.
-- uses: ref_hist_sales, ref_customers
SELECT order_date AS day, order_id, customer_id,
       (SELECT buyer.region FROM ref_customers buyer WHERE buyer.customer_id = line.customer_id) AS region,
       product_id, category, subcategory, country, quantity, revenue, cogs, revenue - cogs AS gross_margin
FROM ref_hist_sales line
