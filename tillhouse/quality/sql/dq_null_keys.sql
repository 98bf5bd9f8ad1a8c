-- Rows without a key.
-- uses: layer_keys
SELECT layer, feed, count(found) AS row_count, count(found) - count(key_value) AS null_keys
FROM (
    SELECT layer, unnest(['sales_tx', 'products', 'partner_orders']) AS feed
    FROM (VALUES ('RAW'), ('REF')) layers(layer)
)
LEFT JOIN (SELECT *, true AS found FROM layer_keys) USING (layer, feed)
GROUP BY ALL
