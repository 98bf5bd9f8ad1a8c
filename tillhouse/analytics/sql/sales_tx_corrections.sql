-- What each re-sent version of an order changed.
WITH versions AS (
    SELECT *, row_number() OVER arrival AS version_no, lag(sent) OVER arrival AS was,
           lead(_file_row) OVER arrival IS NULL AS is_current
    FROM sales_tx_raw sent WHERE order_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY order_id ORDER BY _loaded_at, _file_row, _file_name)
)
SELECT order_id, version_no, _loaded_at, _file_name,
       concat_ws(',',
           if(order_ts IS DISTINCT FROM was.order_ts, 'order_ts', NULL),
           if(customer_id IS DISTINCT FROM was.customer_id, 'customer_id', NULL),
           if(email IS DISTINCT FROM was.email, 'email', NULL),
           if(country IS DISTINCT FROM was.country, 'country', NULL),
           if(amount IS DISTINCT FROM was.amount, 'amount', NULL),
           if(currency IS DISTINCT FROM was.currency, 'currency', NULL),
           if(payment_type IS DISTINCT FROM was.payment_type, 'payment_type', NULL)) AS changed_columns,
       amount - was.amount AS amount_change, is_current
FROM versions
WHERE version_no > 1
