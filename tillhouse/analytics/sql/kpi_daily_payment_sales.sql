-- Payments and refunds by day, currency and payment type.
-- uses: ref_sales_tx
SELECT CAST(order_ts AS DATE) AS day, currency, payment_type,
       count(*) FILTER (amount >= 0) AS payments, count(*) FILTER (amount < 0) AS refunds,
       coalesce(sum(amount) FILTER (amount >= 0), 0) AS paid, coalesce(-sum(amount) FILTER (amount < 0), 0) AS refunded
FROM ref_sales_tx
WHERE order_ts IS NOT NULL
GROUP BY day, currency, payment_type
