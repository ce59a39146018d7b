WITH files AS (
    SELECT source_name, count(DISTINCT file_name) AS n_files
    FROM export_lines
    WHERE source_name IN ('issues', 'changelog', 'sprints', 'incidents', 'projects')
    GROUP BY source_name
)
SELECT source_name, n_files,
       count(line_id) - count(reason) AS n_rows,
       count(reason) AS n_rejected,
       coalesce(sum(len(v) - list_count(v)) FILTER (reason IS NULL), 0)::BIGINT AS n_nulls,
       min(list_min(times)) FILTER (reason IS NULL) AS first_time,
       max(list_max(times)) FILTER (reason IS NULL) AS last_time
FROM files LEFT JOIN {{validated_lines}} USING (source_name)
GROUP BY source_name, n_files
