SELECT DISTINCT *, strftime(changed_at, '%Y-%m') AS changed_month FROM {{canonical_changelog}}
