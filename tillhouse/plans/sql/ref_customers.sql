-- Each customer's least attributes and first and last load.
-- uses: ref_sales_tx
SELECT customer_id, min(COLUMNS(['email', 'country', 'region'])),
       min(_loaded_at) AS first_seen_at, max(_loaded_at) AS last_seen_at
FROM ref_sales_tx
GROUP BY customer_id
HAVING customer_id IS NOT NULL
