WITH RECURSIVE
    links AS (
        SELECT DISTINCT issue_key, to_status AS blocker
        FROM changelog
        WHERE field = 'blocked_by' AND to_status IS NOT NULL
    ),
    reach AS (
        SELECT * FROM links
        UNION
        SELECT r.issue_key, l.blocker FROM reach r JOIN links l ON l.issue_key = r.blocker
    ),
    circular AS (
        SELECT issue_key FROM reach
        WHERE blocker IN (SELECT issue_key FROM reach WHERE issue_key = blocker)
    ),
    paths AS (
        SELECT issue_key, blocker, 1 AS n FROM links ANTI JOIN circular USING (issue_key)
        UNION
        SELECT p.issue_key, l.blocker, n + 1 FROM paths p JOIN links l ON l.issue_key = p.blocker
    )
SELECT issue_key,
       count(DISTINCT links.blocker) AS blockers,
       count(n) = 0 AS is_circular,
       max(n) AS chain_length,
       first(paths.blocker ORDER BY n DESC, paths.blocker) AS root_blocker
FROM links LEFT JOIN paths USING (issue_key)
GROUP BY issue_key
