SELECT analytics_date, total_orders, total_revenue, avg_order_value, orders_delivered, orders_cancelled,
       unique_customers
FROM @daily_order_figures
