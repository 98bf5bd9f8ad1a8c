-- How many rows of each loaded file are still their key's latest.
-- uses: raw_keys
SELECT feed, _loaded_at, _file_name, count(*) AS row_count, count(*) - count(key_value) AS null_key_rows,
       count(*) FILTER (age = 1) AS surviving_rows, count(*) FILTER (age > 1) AS superseded_rows
FROM (SELECT *, rank() OVER (PARTITION BY feed, key_value ORDER BY (_loaded_at, _file_row, _file_name) DESC) AS age
      FROM raw_keys)
GROUP BY ALL
