-- Each country's daily orders against the median of the eight like weekdays before.
-- uses: ref_hist_sales
WITH daily AS (
    SELECT country, order_date AS day, count(DISTINCT order_id) AS sold
    FROM ref_hist_sales WHERE country IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT country, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY country
),
compared AS (
    SELECT country, day, coalesce(sold, 0) AS orders, median(coalesce(sold, 0)) OVER earlier AS usual_orders
    FROM calendar LEFT JOIN daily USING (country, day)
    WINDOW earlier AS (PARTITION BY country, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 8
)
SELECT *, if(orders > 2 * usual_orders, 'high', if(2 * orders < usual_orders, 'low', 'normal')) AS flag FROM compared
