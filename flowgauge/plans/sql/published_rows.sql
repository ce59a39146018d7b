SELECT extract_name, row_text
FROM {{extract_rows}}
WHERE (SELECT bool_and(is_match) FROM {{reconciliation_gate}} WHERE is_blocking)
