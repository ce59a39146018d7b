SELECT line_id, source_name, file_name, line_no, reason
FROM {{validated_lines}}
WHERE reason IS NOT NULL
