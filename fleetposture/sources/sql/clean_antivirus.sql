SELECT
    row_seq, resource_id, nullif(nullif(nullif(display_name0, 'null'), 'NULL'), 'Null') AS display_name0,
    product_state0, scanned_at
FROM antivirus_product
