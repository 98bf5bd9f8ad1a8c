-- Every partner document, typed; unreadable values are null.
WITH texts AS (
    SELECT *, doc ->> '$.event_ts' AS time_text,
           [CASE WHEN json_type(doc, path) = 'DOUBLE' OR regexp_full_match(doc ->> path, '[+-]?\d+(\.\d+)?')
                 THEN doc ->> path END
            FOR path IN ['$.partner_order_id', '$.quantity', '$.unit_price']] AS numbers
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM partner_orders_raw)
)
SELECT TRY_CAST(TRY_CAST(numbers[1] AS DECIMAL(38, 0)) AS BIGINT) AS partner_order_id,
       CASE WHEN regexp_full_match(time_text, '\d{1,10}') THEN make_timestamp(CAST(time_text AS BIGINT) * 1000000)
            WHEN regexp_full_match(time_text,
                                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS event_ts,
       doc ->> '$.partner' AS partner, doc ->> '$.sku' AS sku,
       TRY_CAST(TRY_CAST(numbers[2] AS DECIMAL(38, 0)) AS BIGINT) AS quantity,
       TRY_CAST(numbers[3] AS DECIMAL(10, 2)) AS unit_price,
       doc ->> '$.status' AS status, _loaded_at, _file_name, _file_row
FROM texts
