-- Frequent product sets, grown one product at a time together with the orders that hold them.
-- uses: basket_contents
WITH RECURSIVE baskets AS (SELECT count(DISTINCT order_id) AS total FROM basket_contents),
grown(products, holders) AS (
    SELECT [product_id], list(order_id) FROM basket_contents GROUP BY product_id
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(holders) AS order_id FROM grown) JOIN basket_contents USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT total FROM baskets)
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, len(holders) AS orders,
       len(holders) / (SELECT total FROM baskets) AS support
FROM grown
WHERE len(products) > 1
