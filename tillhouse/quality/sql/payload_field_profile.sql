-- The top-level fields of the JSON feeds by type.
WITH documents AS (
    SELECT 'products' AS feed, TRY_CAST(payload AS JSON) AS doc, _loaded_at FROM products_raw
    UNION ALL SELECT 'partner_orders', TRY_CAST(payload AS JSON), _loaded_at FROM partner_orders_raw
),
fields AS (
    SELECT feed, _loaded_at, member.key AS field_name, member.type AS kind
    FROM documents, json_each(doc) AS member WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT feed, _loaded_at, NULL, 'not_an_object' FROM documents WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
)
SELECT feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS documents, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM fields
GROUP BY ALL
