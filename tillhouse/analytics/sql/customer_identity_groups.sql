-- Customer ids connected by shared addresses, found by passing lesser ids along the links.
-- uses: latest_transactions
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS address
    FROM latest_transactions WHERE customer_id IS NOT NULL
),
spokes AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY address) AS other FROM uses WHERE address IS NOT NULL
),
links AS (SELECT one, other FROM spokes UNION SELECT other, one FROM spokes),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
