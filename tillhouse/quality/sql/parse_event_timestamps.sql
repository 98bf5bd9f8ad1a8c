-- The forms of event time per partner and day.
-- uses: extract_fields_lenient
SELECT partner,
       CASE WHEN sent IS NULL THEN 'missing' WHEN event_ts IS NULL THEN 'unreadable'
            WHEN NOT contains(sent, '-') THEN 'epoch' WHEN length(sent) = 10 THEN 'date'
            WHEN regexp_matches(sent, '(Z|[+-]\d\d:\d\d)$') THEN 'zoned' ELSE 'local' END AS form,
       CAST(event_ts AS DATE) AS day, count(*) AS row_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT *, TRY_CAST(payload AS JSON) ->> '$.event_ts' AS sent FROM partner_orders_raw)
JOIN extract_fields_lenient USING (_loaded_at, _file_name, _file_row)
GROUP BY ALL
