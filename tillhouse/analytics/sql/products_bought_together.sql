-- Each product's five most frequent companions, by brute force.
-- uses: basket_contents
WITH sold AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_contents)
SELECT one.product_id,
       CAST(rank() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id) AS INTEGER) AS pair_rank,
       other.product_id AS other_product_id, count(*) AS shared_orders, count(*) / one.orders AS confidence,
       count(*) / one.orders * (SELECT count(DISTINCT order_id) FROM sold) / other.orders AS lift
FROM sold one JOIN sold other ON one.order_id = other.order_id AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.orders, other.orders
HAVING shared_orders >= 2
QUALIFY pair_rank <= 5
