-- The loaded exports take the names of the landed tables, and so feed the same definitions.
WITH loaded AS (SELECT * FROM {{validated_lines}} WHERE reason IS NULL),
     issues AS (
         SELECT v[1] AS issue_key, v[2] AS issue_type, v[8] AS assignee_id, v[9] AS sprint,
                v[10] AS squad
         FROM loaded
         WHERE source_name = 'issues'
         QUALIFY line_id = max(line_id) OVER (PARTITION BY v[1])
     ),
     changelog AS (
         SELECT line_id AS change_id, v[1] AS issue_key, v[2] AS field, v[3] AS from_status,
                v[4] AS to_status, times[1] AS changed_at, NULL AS loaded_at
         FROM loaded
         WHERE source_name = 'changelog'
     ),
     incidents AS (
         SELECT v[2] AS project_key, v[3] AS sprint FROM loaded WHERE source_name = 'incidents'
     ),
     projects AS (
         SELECT v[2] AS project_name, v[3] AS project_key, v[5] AS is_priority
         FROM loaded
         WHERE source_name = 'projects'
         QUALIFY v[3] IS NULL OR line_id = max(line_id) OVER (PARTITION BY v[3])
     )
SELECT extract_name, row_text FROM {{extract_rows}}
