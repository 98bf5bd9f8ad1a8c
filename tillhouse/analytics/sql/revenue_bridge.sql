-- Each category's monthly revenue against a year earlier, split into volume, price, gained and lost products.
-- uses: ref_hist_sales
WITH sold AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, product_id,
           sum(quantity) AS units, sum(revenue) AS revenue
    FROM ref_hist_sales
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (CAST(month + INTERVAL 1 YEAR AS DATE) AS month) FROM sold),
products AS (
    SELECT coalesce(s.month, e.month) AS month, coalesce(s.category, e.category) AS category,
           s.revenue, e.revenue AS prior_revenue,
           (s.units - e.units) * CAST(e.revenue * 100 AS HUGEINT) AS scaled,
           CAST(sign(scaled) * ((2 * abs(scaled) + e.units) // (2 * e.units)) AS DECIMAL(30, 0)) * 0.01 AS volume
    FROM sold s FULL JOIN earlier e ON s.month = e.month AND s.category IS NOT DISTINCT FROM e.category
        AND s.product_id IS NOT DISTINCT FROM e.product_id
),
parts AS (
    SELECT month, category, prior_revenue, volume AS volume_effect, revenue - prior_revenue - volume AS price_effect,
           if(prior_revenue IS NULL, revenue, NULL) AS gained_revenue,
           if(revenue IS NULL, prior_revenue, NULL) AS lost_revenue, revenue
    FROM products
    WHERE month IN (SELECT month FROM sold INTERSECT SELECT month FROM earlier)
)
SELECT month, category, CAST(coalesce(sum(COLUMNS(* EXCLUDE (month, category))), 0) AS DECIMAL(38, 2))
FROM parts
GROUP BY month, category
