WITH counted AS (
         SELECT *, (squad, sprint, assignee_id) AS tracked
         FROM issue_updates
         QUALIFY row_number() OVER (PARTITION BY issue_key, updated_at ORDER BY update_id DESC) = 1
     ),
     turns AS (
         SELECT *
         FROM counted
         WINDOW history AS (PARTITION BY issue_key ORDER BY updated_at)
         QUALIFY is_deleted
              OR lag(is_deleted, 1, true) OVER history
              OR tracked IS DISTINCT FROM lag(tracked) OVER history
     )
SELECT issue_key,
       count(*) FILTER (NOT is_deleted) OVER history AS version_no,
       squad, sprint, assignee_id,
       updated_at AS valid_from,
       lead(updated_at) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY issue_key ORDER BY updated_at)
QUALIFY NOT is_deleted
