-- The document of each partner order that arrived last.
-- uses: extract_fields_lenient
SELECT DISTINCT ON (partner_order_id) * EXCLUDE (_file_row)
FROM extract_fields_lenient
ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC
