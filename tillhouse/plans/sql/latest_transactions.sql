-- The raw row of each order that arrived last.
SELECT DISTINCT ON (order_id) *
FROM sales_tx_raw
ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC
