-- Countries with sales against countries with entitlements.
-- uses: ref_hist_sales
SELECT country, coalesce(entitled, 0) AS roles, revenue,
       CASE WHEN entitled IS NULL THEN 'hidden' WHEN revenue IS NULL THEN 'unused' ELSE 'covered' END AS status,
       nullif(upper(trim(country, ' ')), country) AS likely_meant
FROM (SELECT country, sum(revenue) AS revenue FROM ref_hist_sales GROUP BY country)
FULL JOIN (
    SELECT country, count(DISTINCT role_name) AS entitled
    FROM region_access WHERE role_name IS NOT NULL AND country IS NOT NULL GROUP BY country
) USING (country)
