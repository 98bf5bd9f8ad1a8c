-- The history lines that break no rule.
-- uses: judged_history
SELECT order_id, order_date, customer_id, product_id, category, subcategory, quantity, country, region, unit_price,
       discount_pct, revenue, cogs
FROM judged_history
WHERE failed_rules = ''
