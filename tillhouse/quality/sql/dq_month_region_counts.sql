-- Valid lines per month and the history's own region.
-- uses: ref_hist_sales
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, count(*) AS c
FROM ref_hist_sales
GROUP BY ALL
HAVING c > 1
