SELECT * EXCLUDE (is_deleted, update_id, updated_at, n_versions),
       if(issue_key IN (SELECT issue_key FROM issues), 'updated', 'inserted') AS outcome,
       updated_at
FROM {{dedup_latest}}
WHERE NOT is_deleted
UNION ALL
SELECT *, 'kept', NULL FROM issues ANTI JOIN issue_updates USING (issue_key)
