SELECT request_id, page_no, item_no::INT AS item_no, @json_integer(product->'/id') AS product_id,
       @json_string(product->'/name') AS product_name, @json_number(product->'/price') AS price
FROM (
    SELECT request_id, page_no, unnest(records) AS product, generate_subscripts(records, 1) AS item_no
    FROM @reached_catalog_pages
)
