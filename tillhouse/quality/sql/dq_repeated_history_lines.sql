-- History lines that are equal in every column.
SELECT *, count(*) AS copies FROM hist_sales_raw GROUP BY ALL HAVING copies > 1
