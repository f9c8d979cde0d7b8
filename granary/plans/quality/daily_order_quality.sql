SELECT extracted_at::DATE AS run_date, count(*) AS total_records,
       count(*) - count(DISTINCT order_id) AS duplicate_records,
       9 * count(*) - count(order_id) - count(customer_id) - count(order_date) - count(total_amount) - count(status)
           - count(payment_method) - count(shipping_address) - count(created_at) - count(extracted_at) AS null_values,
       100 - 100 * null_values / (9 * count(*)) AS completeness_pct,
       100 * count(DISTINCT order_id) / count(*) AS order_uniqueness_pct,
       100 * count(DISTINCT customer_id) / count(*) AS customer_uniqueness_pct,
       100 * count(*) FILTER (total_amount > 0) / count(*) AS valid_amount_pct
FROM shop_orders
GROUP BY run_date
