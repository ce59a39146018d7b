SELECT file_name,
       count(*) - count(reason) AS n_rows,
       count(reason) AS n_rejected,
       min(times[1]) FILTER (reason IS NULL) AS first_change,
       max(times[1]) FILTER (reason IS NULL) AS last_change
FROM {{validated_lines}}
WHERE source_name = 'changelog'
GROUP BY file_name
