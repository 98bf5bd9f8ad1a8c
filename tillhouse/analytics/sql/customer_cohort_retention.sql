-- Each monthly cohort's active customers and revenue in later months.
-- uses: ref_hist_sales
WITH lines AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM ref_hist_sales WHERE customer_id <> ''
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(revenue) AS revenue,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
