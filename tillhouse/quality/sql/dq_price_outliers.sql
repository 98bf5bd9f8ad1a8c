-- Valid lines that are free, or more than tenfold off the lower median of their product's positive prices.
-- uses: ref_hist_sales
WITH usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM ref_hist_sales
    WHERE unit_price > 0
    GROUP BY product_id
)
SELECT order_id, order_date, product_id, unit_price, revenue, usual_price,
       CASE WHEN unit_price = 0 THEN 'free' WHEN unit_price > usual_price THEN 'too_high' ELSE 'too_low' END AS reason
FROM ref_hist_sales JOIN usual USING (product_id)
WHERE unit_price > 10 * usual_price OR usual_price > 10 * unit_price
