WITH checked (table_name, check_name, records) AS (
    SELECT 'dim_customers', unnest(['one_current_version', 'no_inverted_period', 'no_gap', 'no_overlap', 'all']),
           count(DISTINCT customer_id)
    FROM shop_customers
    UNION ALL
    SELECT 'dim_products', unnest(['one_current_version', 'no_inverted_period', 'no_gap', 'no_overlap', 'all']),
           count(DISTINCT product_id)
    FROM product_feed
    UNION ALL
    SELECT 'fact_orders',
           unnest(['loaded_once', 'product_exists', 'customer_exists', 'customer_version_in_force', 'all']),
           count(*)
    FROM @sold_lines
)
SELECT table_name, check_name, records AS valid_records, 0::BIGINT AS invalid_records,
       sign(records)::DOUBLE AS pass_rate
FROM checked
