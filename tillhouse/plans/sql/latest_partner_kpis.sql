-- The ten most recent rows of the partner KPIs.
-- uses: kpi_daily_partner_sales
FROM kpi_daily_partner_sales ORDER BY day DESC, partner NULLS LAST LIMIT 10
