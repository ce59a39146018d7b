WITH uses AS (
         SELECT squad, to_status AS raw_label,
                count(DISTINCT change_id) AS n_uses,
                min(changed_at) AS first_used,
                max(changed_at) AS last_used
         FROM changelog LEFT JOIN issues USING (issue_key)
         WHERE field = 'status' AND to_status IS NOT NULL
         GROUP BY ALL
     ),
     labels AS (
         SELECT raw_label, canon_label,
                translate(raw_label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(160),
                          'abcdefghijklmnopqrstuvwxyz') AS spelling
         FROM (SELECT DISTINCT raw_label FROM uses) FULL JOIN status_labels USING (raw_label)
     )
SELECT uses.*, canon_label,
       CASE WHEN canon_label IS NULL THEN (
           SELECT min(canon_label) FROM labels alike WHERE alike.spelling = labels.spelling
       ) END AS suggested_label
FROM uses JOIN labels USING (raw_label)
