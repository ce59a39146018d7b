WITH names AS (
    SELECT unnest([
               'delivery_model', 'squad_summary', 'bottleneck', 'throughput_quality',
               'priority_comparison'
           ]) AS extract_name,
           bool_and(is_match) AS is_published
    FROM {{reconciliation_gate}}
    WHERE is_blocking
)
SELECT extract_name, is_published,
       if(is_published, count(row_text), NULL) AS n_rows,
       if(is_published, coalesce(sum(control::DECIMAL(18, 1)), 0)::DOUBLE, NULL) AS control_total
FROM names LEFT JOIN {{extract_rows}} USING (extract_name)
GROUP BY extract_name, is_published
