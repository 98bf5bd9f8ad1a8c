-- The least-squares line of ln(quantity) on the discount, per subcategory.
-- uses: ref_hist_sales
SELECT category, subcategory, count(*) AS line_count,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1, if(count(DISTINCT y) > 1, regr_slope(y, x), 0), NULL) AS slope,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, CAST(discount_pct AS DOUBLE) AS x, ln(quantity) AS y FROM ref_hist_sales)
GROUP BY category, subcategory
