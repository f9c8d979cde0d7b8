SELECT analytics_date, total_orders, total_revenue, avg_order_value,
       (sum(total_orders) OVER period)::BIGINT AS orders_30d,
       (sum(total_revenue) OVER period)::DECIMAL(18, 2) AS revenue_30d,
       avg(avg_order_value) OVER period AS avg_order_value_30d,
       row_number() OVER (ORDER BY analytics_date DESC) <= 30 AS is_latest
FROM @daily_order_figures
WINDOW period AS (ORDER BY analytics_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
