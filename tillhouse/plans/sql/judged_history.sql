-- Every history line with the rules that it breaks at the close of the reporting period.
SELECT *, concat_ws(',',
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(order_date <= DATE '2025-06-30', NULL, 'order_date'),
    if(quantity > 0, NULL, 'quantity'),
    if(unit_price >= 0, NULL, 'unit_price'),
    if(discount_pct BETWEEN 0 AND 1, NULL, 'discount_pct'),
    if(revenue >= 0, NULL, 'revenue'),
    if(cogs BETWEEN 0 AND revenue, NULL, 'cogs')) AS failed_rules
FROM hist_sales_raw
