-- Each load's size and wait against the lower medians of the 28 loads before it.
-- uses: raw_keys
WITH loads AS (
    SELECT *,
           date_sub('minute', lag(_loaded_at) OVER (PARTITION BY feed ORDER BY _loaded_at), _loaded_at) AS wait_minutes
    FROM (
        SELECT feed, min(_loaded_at) AS _loaded_at, count(*) AS row_count
        FROM raw_keys GROUP BY feed, date_trunc('minute', raw_keys._loaded_at)
    )
),
compared AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER earlier AS usual_row_count,
           quantile_disc(wait_minutes, 0.5) OVER earlier AS usual_wait_minutes
    FROM loads
    WINDOW earlier AS (PARTITION BY feed ORDER BY _loaded_at ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(wait_minutes > 1.5 * usual_wait_minutes, false) AS is_late,
       coalesce(row_count < usual_row_count / 4, false) AS is_thin
FROM compared
