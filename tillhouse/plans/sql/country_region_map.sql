-- The sales region of each country that has one.
SELECT unnest(countries) AS country, region
FROM (VALUES ('EU', ['FR', 'ES', 'DE', 'IT', 'NL', 'BE', 'GB']), ('AMER', ['US', 'CA']), ('APAC', ['AU']))
    AS regions(region, countries)
