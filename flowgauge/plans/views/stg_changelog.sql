-- Status changes only, with one name for each stage on both sides of the move.
SELECT change_id,
       issue_key,
       $canonical_to_status AS to_status_canon,
       $canonical_from_status AS from_status_canon,
       changed_at
FROM ${schema}changelog
WHERE field = $status_field
