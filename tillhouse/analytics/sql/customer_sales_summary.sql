-- Each customer's lifetime totals, best category and rank.
-- uses: hist_sales_day
WITH totals AS (
    SELECT customer_id, region, min(day) AS first_day, max(day) AS last_day, count(DISTINCT order_id) AS orders,
           sum(COLUMNS(['revenue', 'gross_margin']))
    FROM hist_sales_day WHERE customer_id <> '' GROUP BY customer_id, region
),
favourites AS (
    SELECT customer_id, first(category ORDER BY spent DESC, category) AS top_category
    FROM (SELECT customer_id, category, sum(revenue) AS spent FROM hist_sales_day GROUP BY ALL)
    WHERE category IS NOT NULL GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM totals LEFT JOIN favourites USING (customer_id)
