SELECT
    file_name,
    nullif(fields[list_position(header_names, 'order_item_id')], '') AS order_item_id,
    nullif(fields[list_position(header_names, 'order_id')], '') AS order_id,
    nullif(fields[list_position(header_names, 'product_id')], '') AS product_id,
    nullif(fields[list_position(header_names, 'quantity')], '') AS quantity,
    nullif(fields[list_position(header_names, 'unit_price')], '') AS unit_price
FROM ${split_item_lines}
WHERE NOT is_header
