-- Keys with more than one row.
-- uses: layer_keys
SELECT layer, feed, key_value, count(*) AS c FROM layer_keys GROUP BY ALL HAVING c > 1
